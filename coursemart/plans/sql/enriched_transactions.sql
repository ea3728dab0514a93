-- Every feed row as a report row, with the first reason for which it cannot be loaded.
-- uses: checked_transactions, clean_engagement, refresh_postal_lookup, refresh_holiday_lookup
SELECT sale.seq, delivery_id, id_transacao, '***' || cpf_padronizado[4:12] || '**' AS cpf_aluno,
       data_transacao, mes_referencia, valor, curso, cep_cobranca, cidade, uf, bairro,
       list_contains(string_split(datas, ','), data_transacao::VARCHAR) AS venda_em_feriado,
       horas_assistidas, percentual_conclusao,
       TIMESTAMPTZ '2025-01-02 00:00:00+00' AS data_processamento_utc,
       CASE WHEN bad_fields <> '' THEN 'invalid'
            WHEN cep IS NULL OR ano IS NULL THEN 'lookup_failed'
            WHEN length(id_transacao) > 50 OR length(uf) > 2 OR abs(valor) >= 10000000000
              OR abs(horas_assistidas) >= 99999999.995 OR abs(percentual_conclusao) >= 999.995
            THEN 'too_large' END AS reason
FROM checked_transactions AS sale
LEFT JOIN clean_engagement USING (cpf_padronizado, mes_referencia)
LEFT JOIN refresh_postal_lookup ON cep = cep_cobranca
LEFT JOIN refresh_holiday_lookup ON ano = year(data_transacao)
