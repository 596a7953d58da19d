WITH readings AS (
    SELECT owner_id, data, peso, written::DECIMAL(28, 10) AS exact FROM ${day_readings}
    WHERE peso IS NOT NULL
)
SELECT r.owner_id, r.data, r.peso, median(near.peso) AS mediana, count(*) AS leituras
FROM readings r JOIN readings near ON r.owner_id = near.owner_id AND abs(r.data - near.data) <= 14
GROUP BY r.owner_id, r.data, r.peso, r.exact
HAVING leituras >= 3 AND 10 * abs(r.exact - median(near.exact)) > median(near.exact)
