WITH readings AS (FROM ${day_readings} WHERE peso IS NOT NULL AND year(data) BETWEEN 2000 AND 2050),
spine AS (
    SELECT owner_id, unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data
    FROM readings
    GROUP BY owner_id
)
SELECT s.owner_id, s.data,
       p.peso + coalesce((n.peso - p.peso) * (s.data - p.data) / (n.data - p.data), 0) AS peso,
       s.data = p.data AS medido
FROM spine s
ASOF JOIN readings p ON s.owner_id = p.owner_id AND s.data >= p.data
ASOF LEFT JOIN readings n ON s.owner_id = n.owner_id AND s.data < n.data
