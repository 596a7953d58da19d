-- Without created_at, which is the time of the run.
SELECT ${surrogate_key} AS id_alimento_dlq, nome_alimento, unidade_observada, quantidade,
       'Unidade Alternativa' AS motivo
FROM (
    SELECT *, length(nome_alimento) || ':' || nome_alimento || unidade_observada AS natural_key
    FROM ${unit_conflicts}
)
