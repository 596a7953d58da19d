-- The calendar's day whose yyyyMMdd is the row's integer data_referencia.
CASE WHEN data_referencia BETWEEN 20000101 AND 20501231
     THEN try_strptime(data_referencia::VARCHAR, '%Y%m%d')::DATE END
