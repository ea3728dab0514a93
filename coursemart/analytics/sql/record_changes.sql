-- Each valid record with what it changes from the previous record of its sale.
-- uses: clean_transactions
SELECT *, row_number() OVER sale = 1 AS is_first, lag(valor) OVER sale AS old_valor, concat_ws(',',
    if(cpf_padronizado IS DISTINCT FROM lag(cpf_padronizado) OVER sale, 'cpf_padronizado', NULL),
    if(data_transacao IS DISTINCT FROM lag(data_transacao) OVER sale, 'data_transacao', NULL),
    if(valor IS DISTINCT FROM lag(valor) OVER sale, 'valor', NULL),
    if(curso IS DISTINCT FROM lag(curso) OVER sale, 'curso', NULL),
    if(cep_cobranca IS DISTINCT FROM lag(cep_cobranca) OVER sale, 'cep_cobranca', NULL)
) AS differing
FROM clean_transactions
WINDOW sale AS (PARTITION BY id_transacao ORDER BY seq)
