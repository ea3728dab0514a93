WITH courses AS (
    SELECT mes_referencia, curso, count(*) AS sale_count, count(valor) AS priced_count,
           coalesce(sum(valor), 0) AS revenue
    FROM fato_vendas GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(priced_count, 0) AS average_valor,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY mes_referencia), 0)::DOUBLE
           AS month_share
FROM courses
