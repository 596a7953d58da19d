SELECT *, (10 * peso + 6.25 * altura - 5 * idade + 5) * 1.2 AS caloria_basal
FROM (
    SELECT owner_id, strftime(data, '%Y%m%d') AS data_referencia, peso, satisfacao,
           year(data) - coalesce(ano_nascimento, 2003) AS idade, coalesce(altura, 180) AS altura
    FROM ${filled_days} LEFT JOIN perfis USING (owner_id)
)
