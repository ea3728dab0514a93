WITH span AS (
    SELECT unnest(generate_series(min(data_transacao), max(data_transacao), INTERVAL 1 DAY))::DATE
               AS data_transacao
    FROM fato_vendas
), counted AS (
    SELECT data_transacao, list_contains(datas, data_transacao) AS is_holiday
    FROM span JOIN holiday_cache ON ano = year(data_transacao)
), states AS (
    SELECT uf,
           (SELECT count(*) FROM counted WHERE is_holiday) AS holiday_days,
           (SELECT count(*) FROM counted WHERE NOT is_holiday) AS other_days,
           count(*) FILTER (is_holiday) AS holiday_sales,
           count(*) FILTER (NOT is_holiday) AS other_sales
    FROM fato_vendas JOIN counted USING (data_transacao) GROUP BY uf
)
SELECT *, (holiday_sales / nullif(holiday_days, 0))
              / nullif(other_sales / nullif(other_days, 0), 0) AS uplift
FROM states
