SELECT owner_id, data_referencia, alimento, unidade, quantidade::DECIMAL(28, 10) AS amount
FROM notas_nutricao_enriquecida
WHERE alimento IS NOT NULL AND unidade IS NOT NULL AND regexp_full_match(quantidade, '[0-9]+(\.[0-9]+)?')
