WITH totals AS (
    SELECT owner_id, data_referencia, count(*) AS n,
           count(*) FILTER (caloria IS NULL AND has_calories) AS stale,
           sum(COLUMNS('^(proteina|gordura|carboidrato|caloria)$'))
    FROM ${diet_fact}
    LEFT JOIN (
        SELECT DISTINCT id_alimento, true AS has_calories
        FROM ${apply_estimates} WHERE caloria IS NOT NULL
    ) USING (id_alimento)
    GROUP BY owner_id, data_referencia
)
SELECT owner_id, data_referencia, data, coalesce(n, 0) AS itens,
       coalesce(stale, 0) AS itens_defasados, proteina, gordura, carboidrato, caloria, peso,
       caloria_consumida, caloria_total, caloria_superavit, horas_academia, proteina_consumida,
       meta_proteina
FROM (FROM totals FULL JOIN ${health_fact} USING (owner_id, data_referencia))
LEFT JOIN ${calendar_dimension} ON id_calendario = data_referencia
