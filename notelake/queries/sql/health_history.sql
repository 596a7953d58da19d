SELECT row_number() OVER (ORDER BY data_referencia DESC, owner_id) AS posicao, *
FROM ${health_fact}
ORDER BY posicao
