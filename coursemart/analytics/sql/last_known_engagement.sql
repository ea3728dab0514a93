-- uses: current_sales, dated_engagement
SELECT id_transacao, known.mes_referencia AS engagement_month,
       date_diff('month', month_start, data_transacao)::INT AS months_back,
       horas_assistidas, percentual_conclusao
FROM current_sales AS sale ASOF LEFT JOIN dated_engagement AS known
    ON sale.cpf_padronizado = known.cpf_padronizado AND data_transacao >= month_start
