SELECT owner_id, data_referencia,
       max(valor) FILTER (tipo = 'peso') AS peso,
       max(valor) FILTER (tipo = 'satisfacao') AS satisfacao
FROM notas_atributos
GROUP BY ALL
