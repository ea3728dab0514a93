-- uses: clean_transactions, delivery_gate, clean_engagement
SELECT 'transactions' AS feed, seq, cpf_padronizado, mes_referencia, id_transacao, data_transacao,
       valor, curso, cep_cobranca
FROM clean_transactions JOIN delivery_gate USING (delivery_id) WHERE accepted
UNION ALL BY NAME
SELECT 'engagement' AS feed, * FROM clean_engagement
