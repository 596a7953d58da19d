SELECT row_number() OVER (ORDER BY data_referencia DESC, owner_id, nome_arquivo, ordem) AS posicao,
       owner_id, nome_arquivo, ordem, data_referencia, descricao
FROM notas_nutricao
WHERE foi_feito AND ${real_date} IS NOT NULL
QUALIFY posicao <= 1000
ORDER BY posicao
