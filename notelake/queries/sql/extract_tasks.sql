SELECT owner_id, nome_arquivo, ordem, data_referencia, foi_feito,
       regexp_replace(split_part(body, ':', 1), ${white_space}, '', 'g') AS categoria,
       regexp_replace(substr(body, instr(body, ':') + 1), ${white_space}, '', 'g') AS descricao,
       NULL::BIGINT AS quantidade_esforco
FROM ${checklist_lines}
WHERE titulo = 'tarefas'
