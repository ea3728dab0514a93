-- A sale's depth is the number of columns of the group in which it is published.
WITH by_district AS (
    SELECT *, if(count(DISTINCT cpf_aluno) OVER w >= 5, 5, NULL) AS depth FROM fato_vendas
    WINDOW w AS (PARTITION BY mes_referencia, curso, uf, cidade, bairro)
), by_city AS (
    SELECT * REPLACE (coalesce(depth, if(count(DISTINCT cpf_aluno) OVER w >= 5, 4, NULL)) AS depth)
    FROM by_district WINDOW w AS (PARTITION BY depth, mes_referencia, curso, uf, cidade)
), by_state AS (
    SELECT * REPLACE (coalesce(depth, if(count(DISTINCT cpf_aluno) OVER w >= 5, 3, NULL)) AS depth)
    FROM by_city WINDOW w AS (PARTITION BY depth, mes_referencia, curso, uf)
), by_course AS (
    SELECT * REPLACE (coalesce(depth, if(count(DISTINCT cpf_aluno) OVER w >= 5, 2, NULL)) AS depth)
    FROM by_state WINDOW w AS (PARTITION BY depth, mes_referencia, curso)
), by_month AS (
    SELECT * REPLACE (coalesce(depth, if(count(DISTINCT cpf_aluno) OVER w >= 5, 1, NULL)) AS depth)
    FROM by_course WINDOW w AS (PARTITION BY depth, mes_referencia)
), pooled AS (
    SELECT * REPLACE (if(depth > 1, curso, NULL) AS curso, if(depth > 2, uf, NULL) AS uf,
                      if(depth > 3, cidade, NULL) AS cidade, if(depth > 4, bairro, NULL) AS bairro)
    FROM by_month WHERE depth IS NOT NULL
)
SELECT ['mes_referencia', 'curso', 'uf', 'cidade', 'bairro'][depth] AS detail_level,
       mes_referencia, curso, uf, cidade, bairro, count(DISTINCT cpf_aluno) AS students,
       count(*) AS sale_count, coalesce(sum(valor), 0)::DECIMAL(38, 2) AS revenue
FROM pooled GROUP BY ALL
