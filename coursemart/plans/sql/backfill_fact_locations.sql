-- uses: postal_answers
WITH known AS (
    SELECT cep, cidade, uf, bairro FROM postal_cache
    UNION ALL
    SELECT cep, cidade, uf, bairro FROM postal_answers ANTI JOIN postal_cache USING (cep)
)
SELECT id_transacao, cep_cobranca, cidade, uf, bairro, false AS was_filled
FROM fato_vendas WHERE coalesce(cidade, uf, bairro) IS NOT NULL
UNION ALL
SELECT id_transacao, cep_cobranca, known.cidade, known.uf, known.bairro,
       coalesce(known.cidade, known.uf, known.bairro) IS NOT NULL
FROM fato_vendas AS sale LEFT JOIN known ON cep = cep_cobranca
WHERE coalesce(sale.cidade, sale.uf, sale.bairro) IS NULL
