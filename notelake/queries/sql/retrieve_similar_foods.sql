WITH name_words AS (
    SELECT *, count(*) OVER (PARTITION BY nome_alimento) AS size
    FROM (SELECT DISTINCT *, unnest(string_split(nome_alimento, ' ')) AS word FROM d_alimento)
    WHERE word <> ''
), scored AS (
    SELECT p.nome_alimento, k.nome_alimento AS nome_similar, k.status, k.caloria,
           count(*) / (max(p.size) + max(k.size) - count(*)) AS similaridade
    FROM name_words p JOIN name_words k USING (unidade_de_medida, word)
    WHERE p.status = 'PENDENTE' AND k.status IN ('ENRIQUECIDO', 'REVISADO') AND k.caloria IS NOT NULL
    GROUP BY ALL
)
SELECT nome_alimento,
       row_number() OVER (PARTITION BY nome_alimento ORDER BY similaridade DESC, status DESC, nome_similar)
           AS posicao,
       nome_similar, similaridade, caloria
FROM scored
WHERE similaridade >= 0.5
QUALIFY posicao <= 3
