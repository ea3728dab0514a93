WITH levels AS (
    SELECT 'bairro' AS geo_level, uf, cidade, bairro, valor, cep_cobranca FROM fato_vendas
    UNION ALL SELECT 'cidade', uf, cidade, NULL, valor, cep_cobranca FROM fato_vendas
    UNION ALL SELECT 'uf', uf, NULL, NULL, valor, cep_cobranca FROM fato_vendas
    UNION ALL SELECT 'total', NULL, NULL, NULL, valor, cep_cobranca FROM fato_vendas
)
SELECT geo_level, uf, cidade, bairro, count(*) AS sale_count, coalesce(sum(valor), 0) AS revenue,
       count(DISTINCT cep_cobranca) AS postal_codes
FROM levels GROUP BY ALL
