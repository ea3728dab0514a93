-- uses: winning_report_rows
WITH compared AS (
    SELECT id_transacao, a.id_transacao IS NULL AS is_new,
           a.valor AS old_valor, b.valor AS new_valor,
           concat_ws(',',
        if(a.cpf_aluno IS DISTINCT FROM b.cpf_aluno, 'cpf_aluno', NULL),
        if(a.data_transacao IS DISTINCT FROM b.data_transacao, 'data_transacao', NULL),
        if(a.mes_referencia IS DISTINCT FROM b.mes_referencia, 'mes_referencia', NULL),
        if(a.valor IS DISTINCT FROM b.valor, 'valor', NULL),
        if(a.curso IS DISTINCT FROM b.curso, 'curso', NULL),
        if(a.cep_cobranca IS DISTINCT FROM b.cep_cobranca, 'cep_cobranca', NULL),
        if(a.cidade IS DISTINCT FROM b.cidade, 'cidade', NULL),
        if(a.uf IS DISTINCT FROM b.uf, 'uf', NULL),
        if(a.bairro IS DISTINCT FROM b.bairro, 'bairro', NULL),
        if(a.venda_em_feriado IS DISTINCT FROM b.venda_em_feriado, 'venda_em_feriado', NULL),
        if(a.horas_assistidas IS DISTINCT FROM b.horas_assistidas, 'horas_assistidas', NULL),
        if(a.percentual_conclusao IS DISTINCT FROM b.percentual_conclusao,
           'percentual_conclusao', NULL)) AS differing
    FROM winning_report_rows AS b LEFT JOIN fato_vendas AS a USING (id_transacao)
)
SELECT id_transacao,
       CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update'
       END AS change_type,
       if(is_new, '', differing) AS changed_columns, old_valor, new_valor
FROM compared
