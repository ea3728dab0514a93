-- uses: recheck_holiday_flags
SELECT id_transacao, fact.data_transacao,
       coalesce(correct_flag, venda_em_feriado) AS venda_em_feriado,
       correct_flag IS NOT NULL AS was_corrected
FROM fato_vendas AS fact LEFT JOIN recheck_holiday_flags USING (id_transacao)
