SELECT owner_id, nome_arquivo,
       first(fault ORDER BY secao, linha) AS motivo,
       first(texto ORDER BY secao, linha) AS texto,
       count(*) AS n_falhas
FROM (SELECT *, ${line_fault} AS fault FROM ${note_lines})
WHERE fault IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT owner_id, nome_arquivo, 'ilegivel', NULL, 0 FROM ${current_notes} WHERE text IS NULL
