SELECT owner_id, ${calendar_day} AS data, sum(COLUMNS('^(proteina|gordura|carboidrato|caloria)$'))
FROM ${diet_items}
GROUP BY ALL
ORDER BY data DESC NULLS LAST
