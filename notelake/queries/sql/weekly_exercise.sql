SELECT owner_id, date_trunc('week', data)::DATE AS semana,
       count(DISTINCT data) AS dias_registrados,
       count(DISTINCT data) FILTER (caloria < 0) AS dias_ativos,
       coalesce(-sum(caloria) FILTER (caloria < 0), 0) AS caloria_exercicio,
       coalesce(sum(quantidade) FILTER (nome_alimento = 'academia'), 0) AS horas_academia
FROM (SELECT *, ${calendar_day} AS data FROM ${diet_items})
WHERE data IS NOT NULL
GROUP BY ALL
