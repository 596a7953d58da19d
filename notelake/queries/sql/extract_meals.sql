SELECT owner_id, nome_arquivo, ordem, data_referencia, foi_feito,
       starts_with(trimmed, '[') AS eh_meta, trimmed AS descricao
FROM (SELECT *, regexp_replace(body, ${white_space}, '', 'g') AS trimmed FROM ${checklist_lines})
WHERE titulo = 'nutricao'
