-- uses: current_sales
WITH steps AS (
    SELECT cpf_padronizado, curso AS from_course, lead(curso) OVER student AS to_course,
           lead(data_transacao) OVER student - data_transacao AS waited
    FROM current_sales WHERE curso IS NOT NULL
    WINDOW student AS (PARTITION BY cpf_padronizado ORDER BY data_transacao, id_transacao)
)
SELECT from_course, to_course, count(*) AS step_count, count(DISTINCT cpf_padronizado) AS students,
       sum(waited) / count(*) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_course) AS next_share
FROM steps WHERE to_course IS NOT NULL GROUP BY from_course, to_course
