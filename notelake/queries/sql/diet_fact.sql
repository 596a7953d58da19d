SELECT * EXCLUDE (nome_alimento, categoria_alimento) FROM ${diet_items}
