-- uses: clean_transactions
SELECT 'postal' AS lookup_name, cep_cobranca AS lookup_key, count(*) AS sale_rows,
       bool_or(cep_cobranca IN (SELECT cep FROM postal_cache)) AS is_cached
FROM clean_transactions GROUP BY ALL
UNION ALL
SELECT 'holiday', year(data_transacao)::VARCHAR, count(*),
       bool_or(year(data_transacao) IN (SELECT ano FROM holiday_cache))
FROM clean_transactions GROUP BY ALL
