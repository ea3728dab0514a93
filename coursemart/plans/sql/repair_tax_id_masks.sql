-- uses: load_job
WITH judged AS (
    SELECT *, regexp_replace(cpf_aluno, '[^0-9]', '', 'g') AS d,
           CASE WHEN regexp_full_match(cpf_aluno, '\*\*\*\.\d\d\d\.\d\d\d-\*\*') IS NOT FALSE
                THEN 'kept' WHEN length(d) = 11 THEN 'masked' ELSE 'cleared' END AS treatment
    FROM load_job
)
SELECT id_transacao,
       CASE treatment WHEN 'kept' THEN cpf_aluno
                      WHEN 'masked' THEN '***.' || d[4:6] || '.' || d[7:9] || '-**'
       END AS cpf_aluno,
       treatment
FROM judged
