WITH doubtful AS (
    SELECT nome_alimento, status, count(*) AS mencoes, count(DISTINCT owner_id) AS donos
    FROM (SELECT DISTINCT * FROM d_alimento) JOIN notas_nutricao_enriquecida ON alimento = nome_alimento
    WHERE status = 'PENDENTE' OR status = 'ENRIQUECIDO' AND imprecisao = 'Alto'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY mencoes DESC, nome_alimento) AS posicao, *,
       (SELECT count(DISTINCT unidade_observada) FROM dlq_alimento
        WHERE dlq_alimento.nome_alimento = doubtful.nome_alimento) AS conflitos
FROM doubtful
