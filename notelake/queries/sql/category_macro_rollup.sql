WITH eaten AS (
    SELECT *, ${calendar_day} AS data, year(data) AS ano, quarter(data) AS trimestre, month(data) AS mes
    FROM ${diet_items}
    WHERE caloria > 0 AND data IS NOT NULL
)
SELECT categoria_alimento,
       CASE grouping(ano, trimestre, mes)
           WHEN 0 THEN 'mes' WHEN 1 THEN 'trimestre' WHEN 3 THEN 'ano' ELSE 'total' END AS nivel,
       ano, trimestre, mes, count(*) AS itens, count(DISTINCT owner_id) AS donos,
       sum(COLUMNS('^(proteina|gordura|carboidrato|caloria)$'))
FROM eaten
GROUP BY categoria_alimento, ROLLUP (ano, trimestre, mes)
