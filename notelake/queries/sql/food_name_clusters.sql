WITH RECURSIVE names AS (
    SELECT alimento, count(*) AS mencoes, length(alimento) AS size
    FROM notas_nutricao_enriquecida
    WHERE alimento IS NOT NULL
    GROUP BY alimento
), links AS MATERIALIZED (
    SELECT a.alimento AS one, b.alimento AS other
    FROM names a JOIN names b ON b.size BETWEEN a.size - 1 AND a.size + 1
    WHERE least(a.size, b.size) >= 5 AND levenshtein(a.alimento, b.alimento) = 1
), reached AS (
    SELECT alimento AS start, alimento FROM names
    UNION
    SELECT start, other FROM reached JOIN links ON one = alimento
)
SELECT start AS alimento, max(mencoes) FILTER (names.alimento = start) AS mencoes,
       first(names.alimento ORDER BY mencoes DESC, names.alimento) AS nome_canonico,
       count(*) AS nomes_no_grupo
FROM reached JOIN names ON reached.alimento = names.alimento
GROUP BY start
