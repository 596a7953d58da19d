SELECT *, contains(texto, '- [x]') AS foi_feito,
       regexp_replace(texto, CASE WHEN foi_feito THEN '^- \[x\]' ELSE '^- \[ \]' END, '') AS corpo,
       ${line_fault} AS motivo
FROM ${note_lines}
WHERE linha > 0 AND titulo IN ('tarefas', 'nutricao')
