-- The row's data_referencia as a date, if it is a real one written yyyy-MM-dd.
CASE WHEN regexp_full_match(data_referencia, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND data_referencia >= '0001'
     THEN try_cast(data_referencia AS DATE) END
