WITH sections AS (
    SELECT owner_id, nome_arquivo, secao,
           coalesce(string_agg(texto, chr(10) ORDER BY linha) FILTER (linha > 0), '') AS body
    FROM ${note_lines}
    WHERE titulo = 'reflexao'
    GROUP BY ALL
)
SELECT owner_id, nome_arquivo, data_referencia, arg_max(body, secao) AS descricao
FROM ${current_notes}
ANTI JOIN ${quarantine_notes} USING (owner_id, nome_arquivo)
LEFT JOIN sections USING (owner_id, nome_arquivo)
GROUP BY ALL
