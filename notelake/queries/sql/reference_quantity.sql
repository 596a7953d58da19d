-- The amount of the row's unidade for which nutrients are stated.
CASE WHEN unidade IN ('unidade', 'hora', 'fatia') THEN 1
     WHEN unidade IN ('grama', 'mililitro') THEN 100 END::BIGINT
