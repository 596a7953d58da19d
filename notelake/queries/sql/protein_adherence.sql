SELECT owner_id, mes, count(*) AS dias,
       count(*) FILTER (proteina_consumida >= meta_proteina) AS dias_na_meta,
       avg(proteina_consumida) AS proteina_media, avg(meta_proteina) AS meta_media,
       avg(greatest(meta_proteina - proteina_consumida, 0)) AS falta_media
FROM ${dated_health_fact}
WHERE meta_proteina IS NOT NULL AND caloria_consumida > 0
GROUP BY ALL
