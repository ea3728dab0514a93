-- uses: clean_transactions
SELECT id_transacao, seq, received_at, cpf_padronizado, data_transacao, mes_referencia, valor,
       curso, cep_cobranca, count(*) OVER (PARTITION BY id_transacao) AS times_sent
FROM clean_transactions
QUALIFY seq = max(seq) OVER (PARTITION BY id_transacao)
