-- Every owner's real dates with a label, and what was measured on them.
WITH days AS (
    SELECT owner_id, ${real_date} AS data,
           max(valor) FILTER (tipo = 'peso') AS weight,
           max(valor) FILTER (tipo = 'gordura corporal') AS fat,
           max(valor) FILTER (tipo = 'satisfacao') AS satisfacao
    FROM notas_atributos
    GROUP BY ALL
)
SELECT owner_id, data, satisfacao,
       if(regexp_full_match(weight, '[0-9]+([.,][0-9]+)?'), replace(weight, ',', '.'), NULL) AS written,
       written::DOUBLE AS peso,
       if(regexp_full_match(fat, '[0-9]+([.,][0-9]+)?%?'), translate(fat, ',%', '.'), NULL)::DOUBLE
           AS gordura
FROM days
WHERE data IS NOT NULL
