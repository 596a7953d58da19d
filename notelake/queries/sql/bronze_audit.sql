WITH all_rows AS (
    SELECT 'notas_tarefas' AS tabela, * FROM notas_tarefas
    UNION ALL BY NAME SELECT 'notas_nutricao' AS tabela, * FROM notas_nutricao
    UNION ALL BY NAME SELECT 'notas_atributos' AS tabela, * FROM notas_atributos
    UNION ALL BY NAME SELECT 'notas_introspeccao' AS tabela, * FROM notas_introspeccao
), marked AS (
    SELECT tabela, owner_id, nome_arquivo, all_rows AS whole, ${real_date} AS data,
           count(DISTINCT nome_arquivo) OVER (PARTITION BY tabela, owner_id, data_referencia) AS files
    FROM all_rows
)
SELECT tabela, owner_id, count(*) AS linhas, count(*) - count(DISTINCT whole) AS repetidas,
       count(DISTINCT nome_arquivo) AS arquivos, count(*) FILTER (data IS NULL) AS datas_invalidas,
       count(DISTINCT data) FILTER (files > 1) AS dias_em_conflito, max(data) AS ultimo_dia
FROM marked
GROUP BY ALL
