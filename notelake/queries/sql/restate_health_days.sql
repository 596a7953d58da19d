-- The inner d_alimento hides the input table, so that the second fact sees the filled dimension.
WITH changed_foods AS ${apply_estimates}
SELECT owner_id, data_referencia,
       old.caloria_consumida AS consumida_antes, new.caloria_consumida AS consumida_depois,
       old.caloria_total AS total_antes, new.caloria_total AS total_depois,
       old.proteina_consumida AS proteina_antes, new.proteina_consumida AS proteina_depois
FROM ${health_fact} old
JOIN (WITH d_alimento AS (FROM changed_foods) FROM ${health_fact}) new USING (owner_id, data_referencia)
WHERE consumida_antes IS DISTINCT FROM consumida_depois
   OR total_antes IS DISTINCT FROM total_depois
   OR proteina_antes IS DISTINCT FROM proteina_depois
