-- uses: clean_transactions, current_sales
WITH closes AS (
    SELECT DISTINCT mes_referencia,
           (last_day(data_transacao) + 2)::TIMESTAMP AT TIME ZONE 'UTC' AS closed_at
    FROM clean_transactions
), in_force AS (
    SELECT closes.mes_referencia, valor
    FROM closes JOIN clean_transactions AS sale ON received_at < closed_at
    QUALIFY seq = max(seq) OVER (PARTITION BY closes.mes_referencia, id_transacao)
        AND sale.mes_referencia = closes.mes_referencia
), closed AS (
    SELECT mes_referencia, count(*) AS sales, sum(valor) AS revenue FROM in_force GROUP BY ALL
), latest AS (
    SELECT mes_referencia, count(*) AS sales, sum(valor) AS revenue FROM current_sales GROUP BY ALL
)
SELECT mes_referencia,
       coalesce(closed.sales, 0) AS closed_count, coalesce(closed.revenue, 0) AS closed_revenue,
       coalesce(latest.sales, 0) AS latest_count, coalesce(latest.revenue, 0) AS latest_revenue,
       latest_revenue - closed_revenue AS restated_by
FROM closes LEFT JOIN closed USING (mes_referencia) LEFT JOIN latest USING (mes_referencia)
