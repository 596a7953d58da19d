WITH items AS (
    SELECT owner_id, alimento, unidade, replace(data_referencia, '-', '') AS digits,
           if(regexp_full_match(quantidade, '[0-9]+(\.[0-9]+)?'), quantidade, NULL)::DOUBLE AS quantidade
    FROM notas_nutricao_enriquecida
)
SELECT owner_id, try_cast(digits AS BIGINT) AS data_referencia, id_alimento, quantidade,
       COLUMNS('^(proteina|gordura|carboidrato|caloria)$')
           * (quantidade / nullif(quantidade_referencia, 0)),
       nome_alimento, categoria_alimento
FROM items
LEFT JOIN (SELECT DISTINCT * FROM d_alimento) ON alimento = nome_alimento AND unidade = unidade_de_medida
WHERE regexp_full_match(digits, '[0-9]{1,18}')
