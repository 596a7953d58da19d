SELECT *,
       regexp_extract(item, '([0-9]+(?:\.[0-9]+)?)\s*'
           || '(h|min|g|ml|kg|l|xicara|copo|fatia|scoop|pratinho|prato)\s+(?:de|com)?\s*(.+)',
           ['q', 'u', 'f']) AS measured,
       regexp_extract(item, '([0-9]+(?:\.[0-9]+)?)\s+(.+)', ['q', 'f']) AS counted,
       regexp_extract(item, '(.+)\s*-\s*([0-9]+(?:\.[0-9]+)?)\s*'
           || '(h|min|g|ml|kg|l|xicara|copo|fatia|scoop)?', ['f', 'q', 'u']) AS dashed
FROM ${split_meal_items}
