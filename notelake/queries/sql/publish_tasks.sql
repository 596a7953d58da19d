SELECT * FROM notas_tarefas
