SELECT owner_id, nome_arquivo, titulo, data_referencia,
       row_number() OVER (PARTITION BY owner_id, nome_arquivo, titulo ORDER BY secao, linha) - 1 AS ordem,
       contains(texto, '- [x]') AS foi_feito,
       regexp_replace(texto, CASE WHEN foi_feito THEN '^- \[x\]' ELSE '^- \[ \]' END, '') AS body
FROM ${accepted_lines}
WHERE linha > 0 AND titulo IN ('tarefas', 'nutricao')
