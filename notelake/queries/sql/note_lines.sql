SELECT * EXCLUDE (modificado_em)
FROM ${note_versions_lines} SEMI JOIN ${current_notes} USING (owner_id, nome_arquivo, modificado_em)
