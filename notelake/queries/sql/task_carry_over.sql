WITH days AS (
    SELECT owner_id, categoria, descricao, ${real_date} AS data, bool_or(foi_feito) AS done
    FROM ${task_effort}
    WHERE data IS NOT NULL
    GROUP BY ALL
)
SELECT open.owner_id, open.categoria, open.descricao, open.data AS aberta_em,
       min(later.data) AS concluida_em, min(later.data - open.data) AS dias
FROM days open
LEFT JOIN days later
    ON later.owner_id = open.owner_id AND later.categoria = open.categoria
   AND later.descricao = open.descricao AND later.done AND later.data > open.data
WHERE NOT open.done
GROUP BY ALL
