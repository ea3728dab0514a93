-- uses: clean_transactions, enriched_transactions, engagement_observations
-- uses: current_sales, late_engagement_updates
WITH on_arrival AS (
    SELECT sale.seq, horas_assistidas AS hours, percentual_conclusao AS share
    FROM clean_transactions AS sale
    JOIN engagement_observations AS observed USING (cpf_padronizado, mes_referencia)
    WHERE observed.received_at <= sale.received_at
    QUALIFY row_number() OVER (PARTITION BY sale.seq ORDER BY observed.seq DESC) = 1
), stored AS (
    SELECT * FROM enriched_transactions LEFT JOIN on_arrival USING (seq)
    WHERE coalesce(reason, 'too_large') = 'too_large'
      AND (length(id_transacao) > 50 OR length(uf) > 2 OR abs(valor) >= 10000000000
           OR abs(hours) >= 99999999.995 OR abs(share) >= 999.995) IS NOT true
    QUALIFY seq = max(seq) OVER (PARTITION BY id_transacao)
), reloads AS (
    SELECT seq, new_horas, new_percentual, true AS is_reloaded
    FROM late_engagement_updates JOIN current_sales USING (id_transacao)
    WHERE (abs(new_horas) >= 99999999.995 OR abs(new_percentual) >= 999.995) IS NOT true
)
SELECT * FROM fato_vendas ANTI JOIN stored USING (id_transacao)
UNION ALL
SELECT id_transacao, cpf_aluno, data_transacao, mes_referencia, try_cast(valor AS DECIMAL(12, 2)),
       curso, cep_cobranca, cidade, uf, bairro, venda_em_feriado,
       try_cast(if(is_reloaded, new_horas, hours)::VARCHAR AS DECIMAL(10, 2)),
       try_cast(if(is_reloaded, new_percentual, share)::VARCHAR AS DECIMAL(5, 2)),
       if(is_reloaded, TIMESTAMPTZ '2025-01-03 00:00:00+00', data_processamento_utc)
FROM stored LEFT JOIN reloads USING (seq)
