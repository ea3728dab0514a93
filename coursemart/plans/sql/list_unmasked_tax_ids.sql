-- uses: audited_rows
SELECT table_name, id_transacao, cpf_aluno
FROM audited_rows WHERE exposed AND table_name <> 'transaction_feed'
