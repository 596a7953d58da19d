SELECT *,
       (SELECT count(DISTINCT owner_id) FROM notas_atributos
        WHERE data_referencia = data::VARCHAR) AS donos_com_rotulo,
       (SELECT count(DISTINCT owner_id) FROM notas_nutricao_enriquecida
        WHERE data_referencia = data::VARCHAR) AS donos_com_refeicao
FROM ${calendar_dimension}
