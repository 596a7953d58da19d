SELECT *, row_number() OVER (PARTITION BY alimento ORDER BY mentions DESC, unidade NULLS LAST) AS place
FROM (SELECT alimento, unidade, count(*) AS mentions FROM notas_nutricao_enriquecida GROUP BY ALL)
