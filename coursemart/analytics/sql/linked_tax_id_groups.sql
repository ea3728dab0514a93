-- uses: clean_transactions
WITH RECURSIVE links AS (
    SELECT DISTINCT a.cpf_padronizado AS one, b.cpf_padronizado AS other
    FROM clean_transactions AS a JOIN clean_transactions AS b USING (id_transacao)
), reached (origin, cpf_padronizado) AS (
    SELECT one, one FROM links GROUP BY one HAVING one = min(other)
    UNION
    SELECT origin, other FROM reached JOIN links ON one = cpf_padronizado WHERE other > origin
)
SELECT cpf_padronizado, min(origin) AS group_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY cpf_padronizado
