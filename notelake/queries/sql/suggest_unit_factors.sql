WITH usual AS (
    SELECT alimento, unidade, count(*) AS mentions, median(amount)::DOUBLE AS middle
    FROM ${portions}
    WHERE amount > 0
    GROUP BY ALL
    HAVING mentions >= 5
)
SELECT DISTINCT nome_alimento, other.unidade AS unidade_observada, unidade_de_medida,
       other.mentions AS mencoes, other.middle AS mediana_observada, stored.middle AS mediana_canonica,
       stored.middle / other.middle AS fator
FROM d_alimento
JOIN usual stored ON stored.alimento = nome_alimento AND stored.unidade = unidade_de_medida
JOIN usual other ON other.alimento = nome_alimento AND other.unidade <> unidade_de_medida
