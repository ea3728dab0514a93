WITH found AS (
    SELECT seq, regexp_replace(coalesce(cpf_aluno, ''), '[^0-9]', '', 'g') AS digits,
           CASE length(digits) WHEN 11 THEN digits WHEN 10 THEN '0' || digits END AS d
    FROM transaction_feed
)
SELECT seq, digits,
       d[1:3] || '.' || d[4:6] || '.' || d[7:9] || '-' || d[10:11] AS cpf_padronizado,
       '***.' || d[4:6] || '.' || d[7:9] || '-**' AS cpf_mascarado
FROM found
