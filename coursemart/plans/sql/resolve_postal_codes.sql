-- uses: clean_transactions, postal_answers
SELECT cep, coalesce(outcome, 'not_found') AS outcome, coalesce(requests, 1) AS requests,
       cidade, uf, bairro
FROM (SELECT cep_cobranca AS cep FROM clean_transactions EXCEPT SELECT cep FROM postal_cache)
LEFT JOIN postal_answers USING (cep)
