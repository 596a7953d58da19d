SELECT * EXCLUDE (revisao_id, revisado_em)
FROM revisoes_alimento
WHERE id_alimento IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_alimento ORDER BY revisado_em DESC, revisao_id DESC) = 1
