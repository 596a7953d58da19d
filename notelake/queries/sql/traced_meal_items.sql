WITH chosen AS (
    SELECT *,
           CASE WHEN measured.q <> '' THEN [measured.q, measured.u, measured.f]
                WHEN counted.q <> '' THEN [counted.q, 'un', counted.f]
                WHEN dashed.q <> '' THEN [dashed.q, nullif(dashed.u, ''), dashed.f]
                ELSE ['1', 'un', nullif(item, '')] END AS parts,
           parts[1] AS written,
           parts[2] AS symbol,
           CASE symbol WHEN 'copo' THEN 200 WHEN 'xicara' THEN 200 WHEN 'pratinho' THEN 250
                       WHEN 'prato' THEN 500 WHEN 'scoop' THEN 15 END AS size
    FROM ${pattern_matches}
)
SELECT owner_id, nome_arquivo, ordem, posicao, data_referencia, eh_meta, tem_com_com_digito,
       CASE WHEN size IS NOT NULL THEN rtrim(rtrim((written::DECIMAL(28, 10) * size)::VARCHAR, '0'), '.')
            WHEN symbol = 'min'
                THEN (floor((written::DECIMAL(28, 10) * 100 + 30) / 60)::DECIMAL(28, 0) * 0.01)::VARCHAR
            ELSE written END AS quantidade,
       CASE WHEN symbol IN ('ml', 'copo', 'xicara') THEN 'mililitro'
            WHEN symbol IN ('g', 'pratinho', 'prato', 'scoop') THEN 'grama'
            WHEN symbol IN ('h', 'min') THEN 'hora'
            WHEN symbol = 'kg' THEN 'kgrama'
            WHEN symbol = 'un' THEN 'unidade'
            ELSE symbol END AS unidade,
       regexp_replace(parts[3], ${white_space}, '', 'g') AS alimento
FROM chosen
