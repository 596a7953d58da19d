SELECT *, split_part(nome_arquivo, '.', 1) AS data_referencia
FROM notas
WHERE ends_with(nome_arquivo, '.md') AND NOT contains(nome_arquivo, '/')
QUALIFY row_number() OVER (PARTITION BY owner_id, nome_arquivo ORDER BY modificado_em DESC) = 1
