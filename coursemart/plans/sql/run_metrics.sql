-- uses: extract_job, sales_report, daily_sales_etl
SELECT (SELECT count(*) FROM extract_job WHERE feed = 'transactions') AS transacoes_extraidas,
       (SELECT count(*) FROM extract_job WHERE feed = 'engagement') AS engajamentos_extraidos,
       (SELECT count(*) FROM sales_report) AS registros_transformados,
       (SELECT count(*) FROM refresh_postal_lookup) AS ceps_em_cache,
       (SELECT count(*) FROM refresh_holiday_lookup) AS anos_feriados_em_cache,
       (SELECT count(*) FROM loadable_transactions WHERE in_sound_delivery) AS registros_carregados,
       count(*) AS total_registros_destino, count(DISTINCT id_transacao) AS ids_distintos
FROM daily_sales_etl
