SELECT *, strptime(lpad(data_referencia::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS data,
       data_referencia // 100 AS mes
FROM ${health_fact}
