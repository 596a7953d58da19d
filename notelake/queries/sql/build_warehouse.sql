-- The inner d_alimento hides the input table, so that both facts see the extended dimension.
WITH extended AS ${food_dimension_incremental},
models (camada, tabela, counts) AS (
    SELECT 'silver', 'notas_atributos', ${completeness} FROM ${silver_attributes} t
    UNION ALL SELECT 'silver', 'silver_notas_tarefas', ${completeness} FROM notas_tarefas t
    UNION ALL SELECT 'silver', 'dlq_alimento', ${completeness} FROM ${food_dlq_incremental} t
    UNION ALL SELECT 'gold', 'notas_tarefas', ${completeness} FROM notas_tarefas t
    UNION ALL SELECT 'gold', 'd_calendario', ${completeness} FROM ${calendar_dimension} t
    UNION ALL SELECT 'gold', 'd_alimento', ${completeness} FROM extended t
    UNION ALL (
        WITH d_alimento AS (FROM extended)
        SELECT 'gold', 'f_dieta_diaria', ${completeness} FROM ${diet_fact} t
        UNION ALL SELECT 'gold', 'f_saude', ${completeness} FROM ${health_fact} t
    )
)
SELECT camada, tabela, counts.* FROM models
