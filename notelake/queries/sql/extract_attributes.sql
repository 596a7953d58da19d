SELECT owner_id, nome_arquivo, data_referencia,
       regexp_replace(split_part(texto, ':', 1), ${white_space}, '', 'g') AS tipo,
       last(regexp_replace(substr(texto, instr(texto, ':') + 1), ${white_space}, '', 'g')
            ORDER BY secao, linha) AS valor
FROM ${accepted_lines}
WHERE titulo NOT IN ('tarefas', 'nutricao', 'reflexao') AND contains(texto, ':')
GROUP BY ALL
