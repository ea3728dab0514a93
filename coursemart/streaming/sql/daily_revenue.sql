-- uses: current_sales
SELECT data_transacao, count(*) AS sale_count, count(*) - count(valor) AS unpriced_count,
       coalesce(sum(valor), 0) AS revenue
FROM current_sales GROUP BY data_transacao
