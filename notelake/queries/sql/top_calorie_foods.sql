WITH sums AS (
    SELECT owner_id, data_referencia // 100 AS mes, nome_alimento, count(*) AS mencoes,
           sum(caloria) AS total, round(total::DECIMAL(28, 6), 2)::DOUBLE AS rounded
    FROM ${diet_items}
    WHERE caloria > 0 AND ${calendar_day} IS NOT NULL
    GROUP BY owner_id, mes, nome_alimento
)
SELECT owner_id, mes,
       row_number() OVER (PARTITION BY owner_id, mes ORDER BY rounded DESC, nome_alimento) AS posicao,
       nome_alimento, mencoes, rounded AS caloria,
       total / sum(total) OVER (PARTITION BY owner_id, mes) AS participacao
FROM sums
QUALIFY posicao <= 5
