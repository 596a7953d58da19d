SELECT owner_id,
       count(is_item) AS n_itens,
       count(is_item) FILTER (alimento IS NULL) AS n_sem_alimento,
       count(is_item) FILTER (unidade IS NULL) AS n_sem_unidade,
       count(DISTINCT alimento) AS n_alimentos,
       count(is_day) AS n_dias,
       count(is_day) FILTER (peso IS NULL) AS n_dias_sem_peso
FROM (
    SELECT owner_id, alimento, unidade, true AS is_item FROM ${enrich_meals}
    UNION ALL BY NAME
    SELECT owner_id, peso, true AS is_day FROM ${enrich_health}
)
GROUP BY ALL
