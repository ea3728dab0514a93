-- uses: winning_report_rows
SELECT * FROM fato_vendas ANTI JOIN winning_report_rows USING (id_transacao)
UNION ALL
SELECT * FROM winning_report_rows
