WITH RECURSIVE mentions AS (
    SELECT DISTINCT owner_id, data_referencia, alimento
    FROM notas_nutricao_enriquecida
    WHERE alimento IS NOT NULL AND ${real_date} IS NOT NULL
), common AS MATERIALIZED (
    SELECT *, count(DISTINCT (owner_id, data_referencia)) OVER () AS baskets,
           count(*) OVER (PARTITION BY alimento) AS days
    FROM mentions
    QUALIFY 50 * days >= baskets
), sets AS (
    SELECT owner_id, data_referencia, baskets, alimento AS greatest, alimento AS alimentos,
           1::BIGINT AS tamanho, days / baskets AS if_independent
    FROM common
    UNION ALL
    SELECT owner_id, data_referencia, baskets, alimento, alimentos || ' + ' || alimento, tamanho + 1,
           if_independent * days / baskets
    FROM sets JOIN common USING (owner_id, data_referencia, baskets)
    WHERE alimento > greatest AND tamanho < 4
)
SELECT alimentos, tamanho, count(*) AS dias, dias / baskets AS suporte,
       suporte / max(if_independent) AS lift
FROM sets
WHERE tamanho > 1
GROUP BY alimentos, tamanho, baskets
HAVING 50 * dias >= baskets
