SELECT make_timestamp(epoch_us(modificado_em))::DATE AS dia, count(*) AS versoes,
       count(*) FILTER (epoch_us(recebido_em) - epoch_us(modificado_em) > 86400e6) AS atrasadas,
       max(recebido_em) AS ultima_chegada
FROM (SELECT DISTINCT * EXCLUDE (text) FROM notas)
GROUP BY ALL
