SELECT *, lag(massa_magra) OVER (PARTITION BY owner_id ORDER BY mes) AS massa_magra_anterior
FROM (
    SELECT owner_id, year(data) * 100 + month(data) AS mes, count(*) AS dias, avg(peso) AS peso_medio,
           avg(gordura) AS gordura_media, avg(peso * (1 - gordura / 100)) AS massa_magra
    FROM ${filled_days}
    WHERE peso IS NOT NULL AND gordura IS NOT NULL
    GROUP BY ALL
)
