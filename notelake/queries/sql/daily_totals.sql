SELECT owner_id, data_referencia,
       coalesce(sum(caloria) FILTER (caloria > 0), 0) AS caloria_consumida,
       abs(coalesce(sum(proteina) FILTER (caloria > 0), 0)) AS proteina_consumida,
       coalesce(-sum(caloria) FILTER (caloria < 0), 0) AS caloria_exercicio,
       sum(quantidade) FILTER (nome_alimento = 'academia') AS horas_academia
FROM ${diet_items}
GROUP BY ALL
