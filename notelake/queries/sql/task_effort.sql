SELECT * EXCLUDE (pluses) REPLACE (
           if(pluses = 0, descricao, regexp_replace(rtrim(descricao, '+'), ${white_space}, '', 'g'))
               AS descricao,
           if(pluses = 0, quantidade_esforco, pluses) AS quantidade_esforco)
FROM (SELECT *, length(regexp_extract(descricao, '(?:^| )(\+{1,3})$', 1)) AS pluses FROM notas_tarefas)
