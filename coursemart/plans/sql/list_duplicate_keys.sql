-- uses: audited_rows
SELECT table_name, id_transacao, count(*) AS occurrences
FROM audited_rows GROUP BY ALL HAVING occurrences > 1
