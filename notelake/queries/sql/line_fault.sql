-- Why the row's line rejects its note, if it does.
CASE WHEN linha = 0 OR titulo NOT IN ('tarefas', 'nutricao') THEN NULL
     WHEN NOT contains(texto, '- [x]') AND NOT contains(texto, '- [ ]') THEN 'sem_checklist'
     WHEN titulo = 'tarefas' AND NOT contains(texto, ':') THEN 'sem_categoria' END
