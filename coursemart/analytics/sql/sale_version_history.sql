-- uses: record_changes
SELECT id_transacao, (row_number() OVER sale)::INT AS version_no, cpf_padronizado, data_transacao,
       valor, curso, cep_cobranca, received_at AS valid_from,
       lead(received_at) OVER sale AS valid_to
FROM record_changes WHERE differing <> ''
WINDOW sale AS (PARTITION BY id_transacao ORDER BY seq)
