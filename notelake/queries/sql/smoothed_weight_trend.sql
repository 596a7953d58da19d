WITH RECURSIVE readings AS (
    SELECT owner_id, data, peso, row_number() OVER (PARTITION BY owner_id ORDER BY data) AS step
    FROM ${day_readings}
    WHERE peso IS NOT NULL
), trend AS (
    SELECT *, peso AS tendencia FROM readings WHERE step = 1
    UNION ALL
    SELECT r.*, tendencia + (1 - pow(0.9, r.data - t.data)) * greatest(-3, least(3, r.peso - tendencia))
    FROM trend t JOIN readings r ON r.owner_id = t.owner_id AND r.step = t.step + 1
)
SELECT * EXCLUDE (step) FROM trend
