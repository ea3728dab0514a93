-- uses: enriched_transactions
SELECT seq, feed.delivery_id, feed.id_transacao, feed.cpf_aluno, feed.data_transacao,
       valor_brl AS valor, plano_adquirido AS curso, feed.cep_cobranca, reason
FROM transaction_feed AS feed JOIN enriched_transactions USING (seq)
WHERE reason IS NOT NULL
