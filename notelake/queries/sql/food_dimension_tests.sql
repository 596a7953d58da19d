WITH cells AS (
    SELECT coluna, valor, count(*) AS linhas
    FROM (SELECT COLUMNS(*)::VARCHAR FROM d_alimento)
    UNPIVOT INCLUDE NULLS (
        valor FOR coluna IN (id_alimento, nome_alimento, unidade_de_medida, status, quantidade_referencia)
    )
    GROUP BY ALL
)
SELECT CASE WHEN valor IS NULL THEN 'not_null'
            WHEN coluna IN ('id_alimento', 'nome_alimento') AND linhas > 1 THEN 'unique'
            WHEN coluna = 'unidade_de_medida'
                 AND valor NOT IN ('grama', 'mililitro', 'unidade', 'hora', 'fatia')
              OR coluna = 'status' AND valor NOT IN ('PENDENTE', 'ENRIQUECIDO', 'REVISADO')
                THEN 'accepted_values' END AS teste,
       *
FROM cells
WHERE teste IS NOT NULL
