-- The lines of every saved version. DuckDB has no NFKD, so this folds what Portuguese notes use.
WITH folded AS (
    SELECT DISTINCT owner_id, nome_arquivo, modificado_em,
           regexp_replace(text, '\r\n?', chr(10), 'g')
               .lower()
               .translate('áàâãäéèêëíìîïóòôõöúùûüçñºª' || chr(160), 'aaaaaeeeeiiiiooooouuuucnoa ')
               .replace('½', '1⁄2')
               .replace('…', '...')
               .regexp_replace('[\x{300}-\x{34e}]', '', 'g') AS text
    FROM notas
), pieces AS (
    SELECT * EXCLUDE (text), unnest(string_split(text, '## ')) AS piece,
           generate_subscripts(string_split(text, '## '), 1) AS piece_number
    FROM folded
), lines AS (
    SELECT * EXCLUDE (piece), unnest(string_split(piece, chr(10))) AS texto,
           generate_subscripts(string_split(piece, chr(10)), 1) AS line_number
    FROM pieces
)
SELECT owner_id, nome_arquivo, modificado_em,
       dense_rank() OVER (PARTITION BY owner_id, nome_arquivo, modificado_em ORDER BY piece_number) - 1
           AS secao,
       regexp_replace(replace(first_value(texto) OVER section, '#', ''), ${white_space}, '', 'g')
           AS titulo,
       row_number() OVER section - 1 AS linha,
       texto
FROM lines
WHERE regexp_replace(texto, ${white_space}, '', 'g') <> ''
WINDOW section AS (PARTITION BY owner_id, nome_arquivo, modificado_em, piece_number ORDER BY line_number)
