-- Every engagement row with its cleaned student, month and metrics.
WITH found AS (
    SELECT *, regexp_replace(cpf_aluno, '[^0-9]', '', 'g') AS digits,
           CASE length(digits) WHEN 11 THEN digits WHEN 10 THEN '0' || digits END AS d,
           [try_cast(regexp_extract(
                written, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1
            ) AS DOUBLE) FOR written IN [horas_assistidas, percentual_conclusao]] AS numbers
    FROM engagement_feed
)
SELECT d[1:3] || '.' || d[4:6] || '.' || d[7:9] || '-' || d[10:11] AS cpf_padronizado,
       left(mes_referencia, 7) AS mes_referencia, seq, received_at,
       CASE WHEN isfinite(numbers[1]) THEN numbers[1] END AS horas_assistidas,
       CASE WHEN isfinite(numbers[2]) THEN numbers[2] END AS percentual_conclusao
FROM found
