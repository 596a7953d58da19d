-- Each run's tables hide the input tables of the same names from the steps inside it.
WITH earlier_notes AS (FROM notas WHERE epoch(recebido_em) < epoch(TIMESTAMP '2026-09-01')),
first_foods AS (
    WITH notas AS (FROM earlier_notes),
    notas_nutricao AS ${extract_meals},
    notas_nutricao_enriquecida AS ${enrich_meals}
    FROM ${food_dimension_incremental}
),
first_run AS (WITH notas AS (FROM earlier_notes) FROM ${notes_to_health_fact}),
second_run AS (WITH d_alimento AS (FROM first_foods) FROM ${notes_to_health_fact})
SELECT owner_id, data_referencia, if(was_there, 'alterado', 'novo') AS acao,
       * EXCLUDE (owner_id, data_referencia, was_there)
FROM (FROM second_run EXCEPT FROM first_run)
LEFT JOIN (SELECT owner_id, data_referencia, true AS was_there FROM first_run)
    USING (owner_id, data_referencia)
UNION ALL BY NAME
SELECT 'removido' AS acao, * FROM first_run ANTI JOIN second_run USING (owner_id, data_referencia)
