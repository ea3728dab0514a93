WITH courses AS (
    SELECT year(data_transacao)::INT AS ano, uf, curso,
           sum(valor) AS revenue, count(*) AS sale_count
    FROM fato_vendas
    WHERE data_transacao IS NOT NULL AND uf IS NOT NULL AND curso IS NOT NULL AND valor IS NOT NULL
    GROUP BY ALL
)
SELECT ano, uf,
       (row_number() OVER (PARTITION BY ano, uf ORDER BY revenue DESC, curso))::INT AS course_rank,
       curso, revenue, sale_count
FROM courses QUALIFY course_rank <= 5
