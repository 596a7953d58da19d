SELECT alimento, unidade, count(*) AS quantidade FROM notas_nutricao_enriquecida GROUP BY ALL
