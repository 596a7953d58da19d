SELECT DISTINCT unidade, ${reference_quantity} AS quantidade_referencia FROM notas_nutricao_enriquecida
