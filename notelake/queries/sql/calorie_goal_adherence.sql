WITH goals AS (
    SELECT owner_id, lower(objetivo) AS goal, if(goal = 'cutting', -300, 0) AS low, low + 300 AS high
    FROM perfis
    WHERE goal IN ('cutting', 'bulking')
)
SELECT owner_id, mes, goal AS objetivo,
       count(*) FILTER (caloria_superavit < low) AS dias_abaixo,
       count(*) FILTER (caloria_superavit BETWEEN low AND high) AS dias_na_faixa,
       count(*) FILTER (caloria_superavit > high) AS dias_acima,
       median(caloria_superavit) AS superavit_mediano
FROM ${dated_health_fact} JOIN goals USING (owner_id)
WHERE caloria_superavit IS NOT NULL AND caloria_consumida > 0
GROUP BY ALL
