WITH cells AS (
    FROM (SELECT * EXCLUDE (written) FROM ${day_readings})
    UNPIVOT INCLUDE NULLS (value FOR measure IN (peso, gordura))
), known AS (
    FROM cells WHERE value IS NOT NULL
), filled AS (
    SELECT c.owner_id, c.data, c.satisfacao, c.measure,
           p.value + coalesce((n.value - p.value) * (c.data - p.data) / (n.data - p.data), 0) AS value
    FROM cells c
    ASOF LEFT JOIN known p ON c.owner_id = p.owner_id AND c.measure = p.measure AND c.data >= p.data
    ASOF LEFT JOIN known n ON c.owner_id = n.owner_id AND c.measure = n.measure AND c.data < n.data
)
SELECT owner_id, data, satisfacao,
       max(value) FILTER (measure = 'peso') AS peso,
       max(value) FILTER (measure = 'gordura') AS gordura
FROM filled
GROUP BY ALL
