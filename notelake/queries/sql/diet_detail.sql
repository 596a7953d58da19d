SELECT owner_id, data_referencia, id_alimento, nome_alimento, quantidade,
       proteina, gordura, carboidrato, caloria
FROM ${diet_items}
WHERE data_referencia IN (20260605, 20260708, 20260713)
ORDER BY data_referencia DESC
