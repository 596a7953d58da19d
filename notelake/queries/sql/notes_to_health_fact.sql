-- Each step's result hides the input table of the same name from the steps after it.
WITH notas_nutricao AS ${extract_meals},
notas_atributos AS ${extract_attributes},
notas_nutricao_enriquecida AS ${enrich_meals},
extended AS ${food_dimension_incremental},
filled_foods AS (WITH d_alimento AS (FROM extended) FROM ${apply_estimates})
FROM (WITH d_alimento AS (FROM filled_foods) FROM ${health_fact})
