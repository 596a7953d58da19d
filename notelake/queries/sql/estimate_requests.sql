SELECT (row_number() OVER (ORDER BY nome_alimento) - 1) // 50 AS lote, *
FROM (
    SELECT DISTINCT id_alimento, nome_alimento, unidade_de_medida, quantidade_referencia
    FROM d_alimento
    WHERE status = 'PENDENTE' AND id_alimento IS NOT NULL AND nome_alimento IS NOT NULL
)
