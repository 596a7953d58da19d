SELECT * FROM d_alimento
UNION ALL
SELECT seen.*
FROM ${food_dimension_full} seen
ANTI JOIN d_alimento ON seen.nome_alimento IS NOT DISTINCT FROM d_alimento.nome_alimento
