-- uses: resolve_postal_codes
SELECT cep, cidade, uf, bairro, false AS is_new FROM postal_cache
UNION ALL
SELECT cep, cidade, uf, bairro, true FROM resolve_postal_codes WHERE outcome <> 'failed'
