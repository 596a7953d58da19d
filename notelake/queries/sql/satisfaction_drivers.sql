WITH days AS (
    SELECT owner_id, satisfacao::INTEGER AS score,
           (SELECT count(DISTINCT t) FROM notas_tarefas t
            WHERE t.owner_id = fact.owner_id AND t.foi_feito AND t.data_referencia = fact.data::VARCHAR
           )::DOUBLE AS tarefas_feitas,
           coalesce(horas_academia, 0) AS horas_academia,
           caloria_consumida
    FROM ${dated_health_fact} fact
    JOIN (SELECT owner_id, data, satisfacao FROM ${day_readings}) USING (owner_id, data)
    WHERE satisfacao IN ('1', '2', '3', '4', '5')
)
SELECT owner_id, fator, count(*) AS dias,
       CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT value) > 1
            THEN round(corr(score, value), 8) END AS correlacao
FROM days UNPIVOT (value FOR fator IN (tarefas_feitas, horas_academia, caloria_consumida))
GROUP BY owner_id, fator
HAVING dias >= 10
