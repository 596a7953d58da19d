SELECT * EXCLUDE (nome_arquivo, ordem, posicao) FROM ${traced_meal_items}
