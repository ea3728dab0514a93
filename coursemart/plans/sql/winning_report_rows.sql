-- The last row of each sale among the reports that have no bad value.
-- uses: conform_report_rows
SELECT * EXCLUDE (seq, report_id, bad_columns) FROM conform_report_rows
WHERE report_id NOT IN (SELECT report_id FROM conform_report_rows WHERE bad_columns <> '')
QUALIFY seq = max(seq) OVER (PARTITION BY id_transacao)
