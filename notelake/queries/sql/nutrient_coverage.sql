SELECT *, itens / sum(itens) OVER (PARTITION BY mes) AS fracao
FROM (
    SELECT strftime(${real_date}, '%Y%m')::BIGINT AS mes,
           CASE WHEN alimento IS NULL THEN 'sem_nome'
                WHEN nome_alimento IS NULL THEN 'desconhecido'
                WHEN (unidade = unidade_de_medida) IS NOT TRUE THEN 'outra_unidade'
                WHEN caloria IS NULL OR coalesce(quantidade_referencia, 0) = 0 THEN 'sem_nutrientes'
                ELSE 'coberto' END AS situacao,
           count(*) AS itens, count(DISTINCT alimento) AS alimentos
    FROM notas_nutricao_enriquecida
    LEFT JOIN (SELECT DISTINCT * FROM d_alimento) ON alimento = nome_alimento
    GROUP BY ALL
)
