WITH foods AS (SELECT DISTINCT * FROM d_alimento),
newest AS (
    FROM ${accepted_estimates}
    QUALIFY row_number() OVER (
        PARTITION BY id_alimento ORDER BY recebido_em DESC, resposta_id DESC, posicao DESC) = 1
)
SELECT f.id_alimento, nome_alimento, unidade_de_medida, quantidade_referencia, 'ENRIQUECIDO' AS status,
       n.categoria_alimento, n.fonte, n.imprecisao, n.proteina, n.gordura, n.carboidrato, n.caloria
FROM foods f JOIN newest n USING (id_alimento)
WHERE f.status IN ('PENDENTE', 'ENRIQUECIDO')
UNION ALL
FROM foods
WHERE (status IN ('PENDENTE', 'ENRIQUECIDO') AND id_alimento IN (SELECT id_alimento FROM newest))
    IS NOT TRUE
