-- uses: record_changes
SELECT seq, id_transacao, if(is_first, 'insert', 'update') AS change_type,
       if(is_first, '', differing) AS changed_columns, old_valor, valor AS new_valor
FROM record_changes WHERE differing <> ''
