WITH counted AS (
    SELECT 'raw_notas_tarefas' AS tabela, count(*) AS linhas, count(COLUMNS(*)) FROM notas_tarefas
    UNION ALL BY NAME
    SELECT 'raw_notas_nutricao' AS tabela, count(*) AS linhas, count(COLUMNS(*)) FROM notas_nutricao
    UNION ALL BY NAME
    SELECT 'raw_notas_atributos' AS tabela, count(*) AS linhas, count(COLUMNS(*)) FROM notas_atributos
    UNION ALL BY NAME
    SELECT 'raw_notas_introspeccao' AS tabela, count(*) AS linhas, count(COLUMNS(*))
    FROM notas_introspeccao
    UNION ALL BY NAME
    SELECT 'raw_notas_nutricao_enriquecida' AS tabela, count(*) AS linhas, count(COLUMNS(*))
    FROM notas_nutricao_enriquecida
    UNION ALL BY NAME
    SELECT 'raw_notas_atributos_enriquecido' AS tabela, count(*) AS linhas, count(COLUMNS(*))
    FROM ${enrich_health}
)
SELECT tabela, coluna, linhas, linhas - filled AS nulos
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (tabela, linhas)) INTO NAME coluna VALUE filled)
