-- uses: current_sales, engagement_observations, clean_engagement
WITH known AS (
    SELECT id_transacao, horas_assistidas, percentual_conclusao
    FROM current_sales AS sale
    JOIN engagement_observations AS observed USING (cpf_padronizado, mes_referencia)
    WHERE observed.received_at <= sale.received_at
    QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY observed.seq DESC) = 1
)
SELECT id_transacao, mes_referencia,
       known.horas_assistidas AS old_horas, known.percentual_conclusao AS old_percentual,
       latest.horas_assistidas AS new_horas, latest.percentual_conclusao AS new_percentual
FROM current_sales
LEFT JOIN known USING (id_transacao)
LEFT JOIN clean_engagement AS latest USING (cpf_padronizado, mes_referencia)
WHERE old_horas IS DISTINCT FROM new_horas OR old_percentual IS DISTINCT FROM new_percentual
