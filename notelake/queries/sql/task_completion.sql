SELECT owner_id, date_trunc('week', ${real_date})::DATE AS semana, categoria,
       count(*) AS tarefas, count(*) FILTER (foi_feito) AS feitas, feitas / tarefas AS taxa,
       coalesce(sum(quantidade_esforco) FILTER (foi_feito), 0)::BIGINT AS esforco_feito
FROM (SELECT DISTINCT * FROM ${task_effort})
WHERE semana IS NOT NULL
GROUP BY owner_id, semana, categoria
