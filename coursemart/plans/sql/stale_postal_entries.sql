-- uses: postal_answers
SELECT cep, cached.cidade AS old_cidade, cached.uf AS old_uf, cached.bairro AS old_bairro,
       fresh.cidade AS new_cidade, fresh.uf AS new_uf, fresh.bairro AS new_bairro,
       (SELECT count(*) FROM fato_vendas WHERE cep_cobranca = cached.cep) AS stored_sales
FROM postal_cache AS cached LEFT JOIN postal_answers AS fresh USING (cep)
WHERE outcome IS DISTINCT FROM 'failed'
  AND (cached.cidade IS DISTINCT FROM fresh.cidade OR cached.uf IS DISTINCT FROM fresh.uf
       OR cached.bairro IS DISTINCT FROM fresh.bairro)
