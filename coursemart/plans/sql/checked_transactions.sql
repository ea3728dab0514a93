-- Every feed row with its cleaned values and the essential fields that are unusable.
-- uses: missing_tokens, standardize_tax_ids, standardize_postal_codes
-- uses: standardize_dates, standardize_amounts
WITH cleaned AS (
    SELECT seq, delivery_id, received_at,
           CASE WHEN id_transacao NOT IN (FROM missing_tokens) THEN id_transacao END
               AS id_transacao,
           cpf_padronizado, dates.data_transacao, mes_referencia, valor,
           CASE WHEN plano_adquirido NOT IN (FROM missing_tokens) THEN plano_adquirido END AS curso,
           codes.cep_cobranca
    FROM transaction_feed
    JOIN standardize_tax_ids USING (seq)
    JOIN standardize_postal_codes AS codes USING (seq)
    JOIN standardize_dates AS dates USING (seq)
    JOIN standardize_amounts USING (seq)
)
SELECT *, concat_ws(',',
    CASE WHEN id_transacao IS NULL THEN 'id_transacao' END,
    CASE WHEN cpf_padronizado IS NULL THEN 'cpf_aluno' END,
    CASE WHEN data_transacao IS NULL THEN 'data_transacao' END,
    CASE WHEN cep_cobranca IS NULL THEN 'cep_cobranca' END) AS bad_fields
FROM cleaned
