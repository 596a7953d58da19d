SELECT * EXCLUDE (amount), amount::DOUBLE AS quantidade, (median(amount) OVER food)::DOUBLE AS mediana
FROM ${portions}
WINDOW food AS (PARTITION BY alimento, unidade)
QUALIFY count(*) OVER food >= 20 AND amount > 5 * median(amount) OVER food
