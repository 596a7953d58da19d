SELECT fonte, e.imprecisao, count(*) AS pares,
       avg(abs(e.caloria - r.caloria)) AS erro_medio,
       max(abs(e.caloria - r.caloria)) AS erro_maximo,
       count(*) FILTER (5 * abs(e.caloria - r.caloria) <= abs(r.caloria)) AS pares_proximos
FROM ${accepted_estimates} e JOIN ${latest_reviews} r USING (id_alimento)
WHERE r.caloria IS NOT NULL
GROUP BY ALL
