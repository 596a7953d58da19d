SELECT other.alimento AS nome_alimento, other.unidade AS unidade_observada, other.mentions AS quantidade,
       leader.unidade AS unidade_lider, leader.mentions AS quantidade_lider
FROM ${ranked_units} other
JOIN ${ranked_units} leader ON other.alimento IS NOT DISTINCT FROM leader.alimento
WHERE leader.place = 1 AND other.place > 1
