SELECT owner_id, data_referencia, caloria_total, caloria_consumida,
       caloria_total - 300 AS meta_caloria_deficit, caloria_total + 300 AS meta_caloria_superavit
FROM ${health_fact}
