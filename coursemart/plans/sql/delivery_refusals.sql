-- A delivery is refused by the first stage that finds a fault in any of its rows.
-- uses: checked_transactions, enriched_transactions, refresh_postal_lookup
WITH tests AS (
    SELECT seq, sale.delivery_id, reason,
           list_position(['invalid', 'lookup_failed', 'too_large'], reason) AS stage,
           CASE reason
               WHEN 'invalid' THEN string_split(bad_fields, ',')
               WHEN 'lookup_failed' THEN [
                   if(venda_em_feriado IS NULL, 'data_transacao', NULL),
                   if(cep IS NULL, 'cep_cobranca', NULL)]
               ELSE [
                   if(length(sale.id_transacao) > 50, 'id_transacao', NULL),
                   if(abs(sale.valor) >= 10000000000, 'valor', NULL),
                   if(length(sale.uf) > 2, 'uf', NULL),
                   if(abs(horas_assistidas) >= 99999999.995, 'horas_assistidas', NULL),
                   if(abs(percentual_conclusao) >= 999.995, 'percentual_conclusao', NULL)]
           END AS faults
    FROM enriched_transactions AS sale
    JOIN checked_transactions USING (seq)
    LEFT JOIN refresh_postal_lookup ON cep = sale.cep_cobranca
    WHERE reason IS NOT NULL
    QUALIFY stage = min(stage) OVER (PARTITION BY sale.delivery_id)
), refused AS (
    SELECT delivery_id, reason, count(*) AS bad_rows, flatten(list(faults)) AS faults
    FROM tests GROUP BY ALL
)
SELECT delivery_id, reason, bad_rows,
       array_to_string([
           name FOR name IN ['id_transacao', 'cpf_aluno', 'data_transacao', 'valor', 'cep_cobranca',
                             'uf', 'horas_assistidas', 'percentual_conclusao']
           IF list_contains(faults, name)], ',') AS bad_columns
FROM refused
