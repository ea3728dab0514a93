-- uses: audited_rows
WITH name_columns AS (
    SELECT 'fato_vendas' AS table_name, count(*) AS name_columns
    FROM (DESCRIBE fato_vendas) WHERE column_name = 'nome_aluno'
    UNION ALL
    SELECT 'pending_report', count(*) FROM (DESCRIBE pending_report)
    WHERE column_name = 'nome_aluno'
    UNION ALL
    SELECT 'transaction_feed', count(*)
    FROM (DESCRIBE transaction_feed) WHERE column_name = 'nome_aluno'
), counts AS (
    SELECT table_name, name_columns, count(audited_rows.table_name) AS total_rows,
           count(DISTINCT id_transacao) AS distinct_ids, count(*) FILTER (exposed) AS exposed_ids
    FROM name_columns LEFT JOIN audited_rows USING (table_name) GROUP BY ALL
), findings AS (
    SELECT *, unnest([1, 2, 3]) AS rule_no,
           unnest(['unique_id', 'no_name_column', 'masked_tax_id']) AS rule_name,
           unnest([total_rows - distinct_ids, name_columns, exposed_ids]) AS violations
    FROM counts
)
SELECT table_name, rule_name, violations, violations = 0 AS passed,
       rule_no IS NOT DISTINCT FROM
           min(rule_no) FILTER (violations > 0) OVER (PARTITION BY table_name) AS first_failure,
       total_rows, distinct_ids
FROM findings
