-- uses: current_sales
SELECT if(feed.seq IS NULL, fact.mes_referencia, feed.mes_referencia) AS mes_referencia,
       CASE WHEN fact.id_transacao IS NULL THEN 'feed_only'
            WHEN feed.id_transacao IS NULL THEN 'fact_only'
            WHEN feed.data_transacao IS DISTINCT FROM fact.data_transacao
              OR feed.valor IS DISTINCT FROM fact.valor OR feed.curso IS DISTINCT FROM fact.curso
              OR feed.cep_cobranca IS DISTINCT FROM fact.cep_cobranca THEN 'different'
            ELSE 'same' END AS finding,
       count(*) AS sale_count, coalesce(sum(feed.valor), 0) AS feed_amount,
       coalesce(sum(fact.valor), 0) AS fact_amount
FROM current_sales AS feed FULL JOIN fato_vendas AS fact ON feed.id_transacao = fact.id_transacao
GROUP BY 1, 2
