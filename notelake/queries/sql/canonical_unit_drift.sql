SELECT DISTINCT nome_alimento, unidade_de_medida, coalesce(stored.mentions, 0) AS mencoes_atuais,
       leader.unidade AS unidade_lider, leader.mentions AS mencoes_lider
FROM d_alimento
JOIN ${ranked_units} leader ON leader.alimento = nome_alimento AND leader.place = 1
LEFT JOIN ${ranked_units} stored
    ON stored.alimento = nome_alimento AND stored.unidade IS NOT DISTINCT FROM unidade_de_medida
WHERE mencoes_atuais < mencoes_lider
