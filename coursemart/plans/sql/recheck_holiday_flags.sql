SELECT id_transacao, data_transacao, venda_em_feriado AS stored_flag,
       list_contains(datas, data_transacao) AS correct_flag
FROM fato_vendas JOIN holiday_cache ON ano = year(data_transacao)
WHERE stored_flag IS DISTINCT FROM correct_flag
