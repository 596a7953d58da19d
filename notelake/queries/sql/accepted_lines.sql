SELECT *, split_part(nome_arquivo, '.', 1) AS data_referencia
FROM ${note_lines}
QUALIFY count(${line_fault}) OVER (PARTITION BY owner_id, nome_arquivo) = 0
