WITH factors AS (
    SELECT nome_alimento, unidade_observada, stored.unidade_de_medida,
           CASE WHEN unidade_observada || '>' || stored.unidade_de_medida
                    IN ('kgrama>grama', 'l>mililitro') THEN 1000
                WHEN unidade_observada || '>' || stored.unidade_de_medida
                    IN ('grama>kgrama', 'mililitro>l') THEN 0.001
                ELSE suggested.fator END AS fator,
           caloria, quantidade_referencia
    FROM (SELECT DISTINCT nome_alimento, unidade_observada FROM dlq_alimento)
    LEFT JOIN (SELECT DISTINCT * FROM d_alimento) stored USING (nome_alimento)
    LEFT JOIN ${suggest_unit_factors} suggested USING (nome_alimento, unidade_observada)
), converted AS (
    SELECT nome_alimento, unidade_observada, unidade_de_medida, fator, owner_id,
           if(regexp_full_match(replace(data_referencia, '-', ''), '[0-9]{1,18}')
              AND regexp_full_match(quantidade, '[0-9]+(\.[0-9]+)?'), quantidade, NULL)::DOUBLE
               * fator / nullif(quantidade_referencia, 0) * caloria AS gained
    FROM factors
    LEFT JOIN notas_nutricao_enriquecida
        ON alimento IS NOT DISTINCT FROM nome_alimento AND unidade IS NOT DISTINCT FROM unidade_observada
)
SELECT nome_alimento, unidade_observada, unidade_de_medida, fator, count(owner_id) AS itens,
       count(gained) AS itens_recuperados, coalesce(sum(gained), 0) AS caloria_recuperada
FROM converted
GROUP BY ALL
