WITH foods AS ${estimated_foods}, reviews AS ${latest_reviews}
SELECT * REPLACE (if(imprecisao = 'Médio', 'Medio', imprecisao) AS imprecisao)
FROM (
    FROM foods ANTI JOIN reviews USING (id_alimento)
    UNION ALL BY NAME
    SELECT nome_alimento, unidade_de_medida, quantidade_referencia, 'REVISADO' AS status,
           'manual' AS fonte, reviews.*
    FROM foods JOIN reviews ON foods.id_alimento = reviews.id_alimento
)
