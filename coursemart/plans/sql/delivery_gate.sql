-- uses: checked_transactions
SELECT delivery_id, count(*) AS total_rows,
       count(*) FILTER (bad_fields <> '') AS invalid_rows,
       count(*) - count(id_transacao) AS bad_ids,
       count(*) - count(cpf_padronizado) AS bad_tax_ids,
       count(*) - count(data_transacao) AS bad_dates,
       count(*) - count(cep_cobranca) AS bad_postal_codes,
       bool_and(bad_fields = '') AS accepted
FROM checked_transactions GROUP BY delivery_id
