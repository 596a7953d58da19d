SELECT year(data) * 10000 + month(data) * 100 + day(data) AS id_calendario, data, day(data) AS dia,
       month(data) AS mes, monthname(data) AS mes_nome, year(data) AS ano, week(data) AS semana_do_ano,
       quarter(data) AS trimestre, isodow(data) <= 5 AS eh_semana_util
FROM (SELECT range::DATE AS data FROM range(DATE '2000-01-01', DATE '2051-01-01', INTERVAL 1 DAY))
