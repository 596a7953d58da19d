-- The rows of the table t, and those without any null.
{'linhas': count(*),
 'linhas_completas': count(*) FILTER (NOT list_contains(json_type(to_json(t), '$.*'), 'NULL'))}
