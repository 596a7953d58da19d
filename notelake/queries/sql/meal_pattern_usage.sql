WITH texts AS (
    SELECT item, count(*) AS uses,
           CASE WHEN measured.q <> '' THEN ['quantidade_unidade_alimento', measured.u]
                WHEN counted.q <> '' THEN ['quantidade_alimento', 'un']
                WHEN dashed.q <> '' THEN ['alimento_quantidade', nullif(dashed.u, '')]
                ELSE ['alimento', 'un'] END AS reading
    FROM ${pattern_matches}
    GROUP BY ALL
)
SELECT reading[1] AS padrao, reading[2] AS unidade, sum(uses)::BIGINT AS itens, count(*) AS textos,
       first(item ORDER BY uses DESC, item) AS exemplo
FROM texts
GROUP BY ALL
