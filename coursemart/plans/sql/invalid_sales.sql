-- uses: checked_transactions
SELECT seq, feed.delivery_id, feed.id_transacao, feed.cpf_aluno, feed.data_transacao,
       feed.cep_cobranca, bad_fields
FROM transaction_feed AS feed JOIN checked_transactions USING (seq)
WHERE bad_fields <> ''
