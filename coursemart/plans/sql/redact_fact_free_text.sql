-- uses: tax_ids_in_free_text
SELECT id_transacao,
       coalesce(max(redacted) FILTER (column_name = 'curso'), curso) AS curso,
       coalesce(max(redacted) FILTER (column_name = 'cidade'), cidade) AS cidade,
       coalesce(max(redacted) FILTER (column_name = 'bairro'), bairro) AS bairro,
       count(redacted) > 0 AS was_redacted
FROM fato_vendas AS fact LEFT JOIN tax_ids_in_free_text USING (id_transacao)
GROUP BY id_transacao, fact.curso, fact.cidade, fact.bairro
