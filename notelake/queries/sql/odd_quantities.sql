SELECT * FROM notas_nutricao_enriquecida WHERE quantidade IN ('10.000', '0.50')
