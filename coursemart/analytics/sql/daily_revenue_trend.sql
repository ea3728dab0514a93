WITH calendar AS (
    SELECT uf,
           unnest(generate_series(min(data_transacao), max(data_transacao), INTERVAL 1 DAY))::DATE
                   AS sale_day
    FROM fato_vendas GROUP BY uf
), series AS (
    SELECT calendar.uf, sale_day, count(id_transacao) AS sale_count,
           coalesce(sum(valor), 0) AS revenue
    FROM calendar LEFT JOIN fato_vendas AS sale
        ON sale.uf IS NOT DISTINCT FROM calendar.uf AND data_transacao = sale_day
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY uf ORDER BY sale_day RANGE INTERVAL 6 DAYS PRECEDING)
           AS week_revenue,
       sum(revenue) OVER (PARTITION BY uf, last_day(sale_day) ORDER BY sale_day) AS month_to_date
FROM series
