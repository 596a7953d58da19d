SELECT owner_id, data_referencia,
       count(*) FILTER (caloria_consumida > 0) OVER week AS dias_7d,
       avg(caloria_consumida) FILTER (caloria_consumida > 0) OVER week AS consumida_7d,
       avg(caloria_consumida) FILTER (caloria_consumida > 0) OVER four_weeks AS consumida_28d,
       avg(peso) OVER week AS peso_7d,
       sum(caloria_superavit) FILTER (caloria_consumida > 0) OVER so_far AS superavit_acumulado
FROM ${dated_health_fact}
WINDOW so_far AS (PARTITION BY owner_id ORDER BY data),
       week AS (PARTITION BY owner_id ORDER BY data RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY owner_id ORDER BY data RANGE INTERVAL 27 DAYS PRECEDING)
