WITH on_target AS (
    SELECT owner_id, data,
           data - 1 IS DISTINCT FROM lag(data) OVER (PARTITION BY owner_id ORDER BY data) AS starts
    FROM ${dated_health_fact}
    WHERE proteina_consumida >= meta_proteina
)
SELECT owner_id, inicio, max(data) AS fim, count(*) AS dias
FROM (
    SELECT *, max(data) FILTER (starts) OVER (PARTITION BY owner_id ORDER BY data) AS inicio FROM on_target
)
GROUP BY ALL
