-- uses: current_sales
SELECT id_transacao, min(id_transacao) OVER alike AS first_id, count(*) OVER alike AS group_size,
       data_transacao, valor
FROM current_sales WHERE valor > 0 AND curso IS NOT NULL
WINDOW alike AS (PARTITION BY cpf_padronizado, data_transacao, curso, valor)
QUALIFY id_transacao <> first_id
