WITH versions AS (
    SELECT *, recebido_em >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AS is_recent,
           n_tarefas + n_nutricao + n_atributos + n_introspeccao AS stored
    FROM ${note_versions_rows}
)
SELECT owner_id, nome_arquivo,
       CASE WHEN bool_and(is_recent) THEN 'nova'
            WHEN arg_max(is_recent, modificado_em) THEN 'editada'
            ELSE 'ignorada' END AS acao,
       coalesce(arg_max(stored, modificado_em) FILTER (NOT is_recent), 0) AS linhas_antes,
       arg_max(stored, modificado_em) AS linhas_depois
FROM versions
GROUP BY ALL
HAVING bool_or(is_recent)
