SELECT * EXCLUDE (modificado_em) FROM ${note_accounts}
