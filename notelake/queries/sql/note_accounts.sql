SELECT * EXCLUDE (recebido_em)
FROM ${note_versions_rows}
QUALIFY row_number() OVER (PARTITION BY owner_id, nome_arquivo ORDER BY modificado_em DESC) = 1
