SELECT owner_id, data_referencia, count(*) AS itens,
       coalesce(sum(caloria) FILTER (caloria > 0), 0) AS caloria_perdida
FROM ${diet_items}
ANTI JOIN (SELECT owner_id, strftime(data, '%Y%m%d')::BIGINT AS data_referencia FROM ${day_readings})
    USING (owner_id, data_referencia)
GROUP BY ALL
