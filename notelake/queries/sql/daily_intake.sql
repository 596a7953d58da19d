WITH priced AS (
    SELECT owner_id, ${real_date} AS data,
           COLUMNS('^(proteina|caloria)$') * (quantidade::DOUBLE / nullif(quantidade_referencia, 0))
    FROM (SELECT DISTINCT * FROM ${traced_meal_items})
    LEFT JOIN (SELECT DISTINCT * FROM d_alimento)
        ON alimento = nome_alimento AND unidade = unidade_de_medida
)
SELECT owner_id, data, count(*) AS itens, count(*) FILTER (caloria IS NULL) AS itens_sem_caloria,
       coalesce(sum(caloria) FILTER (caloria > 0), 0) AS caloria_consumida,
       coalesce(sum(proteina) FILTER (caloria > 0), 0) AS proteina_consumida,
       coalesce(-sum(caloria) FILTER (caloria < 0), 0) AS caloria_exercicio
FROM priced
WHERE data IS NOT NULL
GROUP BY ALL
