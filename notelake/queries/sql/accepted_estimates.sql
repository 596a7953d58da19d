SELECT *
FROM ${load_estimates}
JOIN (SELECT DISTINCT resposta_id, recebido_em, fonte FROM respostas_estimativa) USING (resposta_id)
WHERE situacao = 'aceita'
