WITH cells AS (SELECT owner_id, data_referencia, tipo, max(valor) AS valor FROM notas_atributos GROUP BY ALL)
SELECT tipo, count(*) AS dias_com_valor,
       (SELECT count(DISTINCT (owner_id, data_referencia)) FROM cells) - count(*) AS dias_nulos,
       min(valor) AS menor_valor, max(valor) AS maior_valor
FROM cells
GROUP BY tipo
