WITH cleaned AS (
    SELECT *, translate(descricao, '[]', '')
                  .regexp_replace('aes( |$)', 'ao\1', 'g')
                  .regexp_replace('oes( |$)', 'ao\1', 'g')
                  .regexp_replace('ens( |$)', 'em\1', 'g')
                  .regexp_replace('ies( |$)', 'ie\1', 'g')
                  .regexp_replace('eis( |$)', 'el\1', 'g')
                  .regexp_replace('ps( |$)', 'p\1', 'g')
                  .regexp_replace('as( |$)', 'a\1', 'g')
                  .regexp_replace('os( |$)', 'o\1', 'g')
                  .regexp_replace('es( |$)', 'e\1', 'g') AS line,
           row_number() OVER () AS line_id
    FROM notas_nutricao
    WHERE foi_feito
), pieces AS (
    SELECT *, regexp_replace(unnest(string_split(line, '+')), ${white_space}, '', 'g') AS piece,
           generate_subscripts(string_split(line, '+'), 1) AS piece_number
    FROM cleaned
), flagged AS (
    SELECT *, regexp_matches(piece, '\scom\s+[0-9]') AS tem_com_com_digito,
           if(tem_com_com_digito, string_split(piece, 'com'), [piece]) AS dishes
    FROM pieces
), dishes AS (
    SELECT *, unnest(dishes) AS dish, generate_subscripts(dishes, 1) AS dish_number FROM flagged
)
SELECT owner_id, nome_arquivo, ordem,
       row_number() OVER (PARTITION BY line_id ORDER BY piece_number, dish_number) - 1 AS posicao,
       data_referencia, eh_meta, tem_com_com_digito,
       regexp_replace(dish, ${white_space}, '', 'g') AS item
FROM dishes
