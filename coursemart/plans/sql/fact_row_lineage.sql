-- uses: checked_transactions, clean_engagement, delivery_refusals
WITH winners AS (
    SELECT id_transacao, sale.seq AS sale_seq, delivery_id, observed.seq AS engagement_seq,
           if(cep_cobranca IN (SELECT cep FROM postal_cache), 'cache', 'service') AS postal_source,
           if(year(data_transacao) IN (SELECT ano FROM holiday_cache), 'cache', 'service')
               AS holiday_source,
           count(*) OVER (PARTITION BY id_transacao) AS versions
    FROM (FROM checked_transactions ANTI JOIN delivery_refusals USING (delivery_id)) AS sale
    LEFT JOIN clean_engagement AS observed USING (cpf_padronizado, mes_referencia)
    QUALIFY sale.seq = max(sale.seq) OVER (PARTITION BY id_transacao)
), refused AS (
    SELECT id_transacao AS refused_id, seq
    FROM checked_transactions SEMI JOIN delivery_refusals USING (delivery_id)
), traced AS (
    FROM winners
    FULL JOIN (SELECT id_transacao, true AS was_stored FROM fato_vendas) USING (id_transacao)
)
SELECT id_transacao,
       CASE WHEN sale_seq IS NULL THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END
           AS origin,
       sale_seq, delivery_id, engagement_seq, postal_source, holiday_source,
       coalesce(versions, 0) AS versions_accepted,
       count(seq) FILTER (sale_seq IS NULL OR seq > sale_seq) AS refused_since
FROM traced LEFT JOIN refused ON refused_id = id_transacao
GROUP BY ALL
