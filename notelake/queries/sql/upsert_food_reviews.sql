WITH reviews AS ${latest_reviews}
FROM d_alimento ANTI JOIN reviews USING (id_alimento)
UNION ALL BY NAME
SELECT nome_alimento, unidade_de_medida, quantidade_referencia, status, fonte, reviews.*
FROM reviews LEFT JOIN d_alimento ON reviews.id_alimento = d_alimento.id_alimento
UNION ALL BY NAME
SELECT * EXCLUDE (revisao_id, revisado_em)
FROM (SELECT DISTINCT * FROM revisoes_alimento WHERE id_alimento IS NULL)
