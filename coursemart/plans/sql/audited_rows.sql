-- The rows of all audited tables, and whether each exposes a taxpayer id.
SELECT *, NOT regexp_full_match(cpf_aluno, '\*\*\*\.\d\d\d\.\d\d\d-\*\*') AS exposed
FROM (
    SELECT 'fato_vendas' AS table_name, id_transacao, cpf_aluno FROM fato_vendas
    UNION ALL SELECT 'pending_report', id_transacao, cpf_aluno FROM pending_report
    UNION ALL SELECT 'transaction_feed', id_transacao, cpf_aluno FROM transaction_feed
)
