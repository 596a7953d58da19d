WITH weeks AS (
    SELECT owner_id, date_trunc('week', data)::DATE AS semana, median(peso) AS peso,
           median(caloria_superavit::DECIMAL(28, 3)) AS surplus
    FROM ${dated_health_fact}
    WHERE peso IS NOT NULL AND caloria_consumida > 0
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT w.owner_id, count(*) AS semanas,
       round(regr_slope(n.peso - w.peso, w.surplus), 10) AS inclinacao,
       round(regr_intercept(n.peso - w.peso, w.surplus), 10) AS intercepto
FROM weeks w JOIN weeks n ON n.owner_id = w.owner_id AND n.semana = w.semana + 7
GROUP BY ALL
HAVING semanas >= 4 AND count(DISTINCT w.surplus) > 1
