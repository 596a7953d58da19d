WITH summed AS (
    SELECT days.owner_id, days.data_referencia::BIGINT AS data_referencia, idade, peso, altura,
           caloria_basal,
           coalesce(sum(caloria) FILTER (caloria > 0), 0) AS eaten,
           coalesce(-sum(caloria) FILTER (caloria < 0), 0) AS burnt,
           sum(quantidade) FILTER (nome_alimento = 'academia') AS horas_academia,
           abs(coalesce(sum(proteina) FILTER (caloria > 0), 0)) AS proteina_consumida
    FROM ${enrich_health} days
    LEFT JOIN ${diet_items} diet
        ON days.owner_id = diet.owner_id AND days.data_referencia::BIGINT = diet.data_referencia
    GROUP BY ALL
), unrounded AS (
    SELECT * EXCLUDE (eaten, burnt), eaten AS caloria_consumida, caloria_basal + burnt AS caloria_total,
           eaten - caloria_total AS caloria_superavit, 1.8 * peso AS meta_proteina
    FROM summed
), rounded AS (
    SELECT owner_id, data_referencia, idade, altura,
           round(COLUMNS('^(peso|caloria|horas|proteina|meta)')::DECIMAL(28, 6), 2)::DOUBLE
    FROM unrounded
)
SELECT owner_id, data_referencia, idade, peso, altura, caloria_basal, caloria_consumida, caloria_total,
       caloria_superavit, horas_academia, proteina_consumida, meta_proteina
FROM rounded
