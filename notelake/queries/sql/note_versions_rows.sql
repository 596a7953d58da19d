-- For every saved version of a note, the rows that it has in bronze while it is in force.
WITH counted AS (
    SELECT owner_id, nome_arquivo, modificado_em,
           count(${line_fault}) AS faults,
           count(*) FILTER (titulo = 'tarefas' AND linha > 0) AS tasks,
           count(*) FILTER (titulo = 'nutricao' AND linha > 0) AS meals,
           count(DISTINCT regexp_replace(split_part(texto, ':', 1), ${white_space}, '', 'g'))
               FILTER (titulo NOT IN ('tarefas', 'nutricao', 'reflexao') AND contains(texto, ':'))
               AS labels
    FROM ${note_versions_lines}
    GROUP BY ALL
)
SELECT DISTINCT owner_id, nome_arquivo, modificado_em, recebido_em,
       split_part(nome_arquivo, '.', 1) AS data_referencia,
       text IS NOT NULL AND coalesce(faults, 0) = 0 AS aceita,
       if(aceita, coalesce(tasks, 0), 0) AS n_tarefas,
       if(aceita, coalesce(meals, 0), 0) AS n_nutricao,
       if(aceita, coalesce(labels, 0), 0) AS n_atributos,
       aceita::BIGINT AS n_introspeccao
FROM notas LEFT JOIN counted USING (owner_id, nome_arquivo, modificado_em)
WHERE ends_with(nome_arquivo, '.md') AND NOT contains(nome_arquivo, '/')
