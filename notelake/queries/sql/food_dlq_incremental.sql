-- Without created_at, which for new rows is the time of the run.
SELECT * EXCLUDE (created_at) FROM dlq_alimento
UNION ALL
SELECT seen.*
FROM ${food_dlq_full} seen
ANTI JOIN dlq_alimento old
    ON seen.nome_alimento IS NOT DISTINCT FROM old.nome_alimento
   AND seen.unidade_observada IS NOT DISTINCT FROM old.unidade_observada
