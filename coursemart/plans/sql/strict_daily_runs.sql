-- After each run, the lookups and the target hold what it and the runs before it have saved.
-- uses: checked_transactions, delivery_refusals
WITH judged AS (
    SELECT *, coalesce(reason = 'too_large', true) AS passes_transform
    FROM checked_transactions LEFT JOIN delivery_refusals USING (delivery_id)
), runs AS (
    SELECT delivery_id, reason, bad_rows, count(*) AS feed_rows FROM judged GROUP BY ALL
), new_codes AS (
    SELECT min(delivery_id) AS saved_by FROM judged
    WHERE cep_cobranca NOT IN (SELECT cep FROM postal_cache)
      AND (passes_transform OR reason = 'lookup_failed' AND bad_columns = 'data_transacao')
    GROUP BY cep_cobranca
), new_years AS (
    SELECT min(delivery_id) AS saved_by FROM judged
    WHERE year(data_transacao) NOT IN (SELECT ano FROM holiday_cache) AND passes_transform
    GROUP BY year(data_transacao)
), loads AS (
    SELECT id_transacao, min(delivery_id) AS saved_by FROM judged WHERE reason IS NULL GROUP BY ALL
), new_sales AS (
    SELECT saved_by FROM loads ANTI JOIN fato_vendas USING (id_transacao)
), exposed AS (
    SELECT saved_by FROM fato_vendas LEFT JOIN loads USING (id_transacao)
    WHERE NOT regexp_full_match(cpf_aluno, '\*{3}\.[0-9]{3}\.[0-9]{3}-\*{2}')
)
SELECT delivery_id,
       CASE WHEN reason = 'invalid' THEN 'extract'
            WHEN reason = 'lookup_failed' THEN 'transform'
            WHEN reason = 'too_large' THEN 'load'
            WHEN EXISTS (FROM exposed WHERE saved_by IS NULL OR saved_by > delivery_id) THEN 'audit'
       END AS failed_stage,
       coalesce(bad_rows, 0) AS bad_rows,
       if(reason IS NULL, feed_rows, 0) AS registros_carregados,
       (SELECT count(*) FROM postal_cache)
           + (SELECT count(*) FROM new_codes WHERE saved_by <= delivery_id) AS ceps_em_cache,
       (SELECT count(*) FROM holiday_cache)
           + (SELECT count(*) FROM new_years WHERE saved_by <= delivery_id)
           AS anos_feriados_em_cache,
       (SELECT count(*) FROM fato_vendas)
           + (SELECT count(*) FROM new_sales WHERE saved_by <= delivery_id)
           AS total_registros_destino,
       'fato_vendas' AS tabela_destino
FROM runs
