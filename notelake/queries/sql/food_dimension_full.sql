SELECT ${surrogate_key} AS id_alimento, alimento AS nome_alimento, unidade AS unidade_de_medida,
       ${reference_quantity} AS quantidade_referencia, 'PENDENTE' AS status
FROM (SELECT *, alimento AS natural_key FROM ${ranked_units} WHERE place = 1)
UNION ALL BY NAME
SELECT * FROM d_alimento WHERE false
