WITH replies AS (
    -- DuckDB lets a comma before a closing bracket pass; JSON doesn't.
    SELECT DISTINCT resposta_id,
           CASE WHEN json_valid(resposta) AND NOT regexp_matches(resposta, ',\s*[\]}]')
                THEN if(json_type(resposta) = 'ARRAY', json_extract(resposta, '$[*]'), NULL) END
               AS elements
    FROM respostas_estimativa
), elements AS (
    SELECT resposta_id, generate_subscripts(elements, 1) - 1 AS posicao, unnest(elements) AS element
    FROM replies
), judged AS (
    SELECT *,
           list_bool_and(list_transform(
               ['id_alimento', 'proteina', 'gordura', 'carboidrato', 'caloria'],
               lambda field: coalesce(json_type(element, '$.' || field), '') IN ('BIGINT', 'UBIGINT')
                   AND try_cast(json_extract_string(element, '$.' || field) AS BIGINT) IS NOT NULL))
           AND json_type(element, '$.categoria_alimento') = 'VARCHAR'
           AND (element ->> 'imprecisao') IN ('Baixo', 'Medio', 'Médio', 'Alto') AS valid,
           if(valid, element, NULL) AS good
    FROM elements
)
SELECT resposta_id, posicao, if(valid, 'aceita', 'elemento_invalido') AS situacao,
       (good ->> 'id_alimento')::BIGINT AS id_alimento,
       good ->> 'categoria_alimento' AS categoria_alimento,
       replace(good ->> 'imprecisao', 'Médio', 'Medio') AS imprecisao,
       (good ->> 'proteina')::BIGINT AS proteina,
       (good ->> 'gordura')::BIGINT AS gordura,
       (good ->> 'carboidrato')::BIGINT AS carboidrato,
       (good ->> 'caloria')::BIGINT AS caloria
FROM judged
UNION ALL BY NAME
SELECT resposta_id, -1 AS posicao, 'resposta_invalida' AS situacao FROM replies WHERE elements IS NULL
