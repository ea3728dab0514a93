-- uses: current_sales, clean_engagement
SELECT id_transacao, '***' || cpf_padronizado[4:12] || '**' AS cpf_aluno, mes_referencia, valor,
       horas_assistidas, percentual_conclusao
FROM current_sales LEFT JOIN clean_engagement USING (cpf_padronizado, mes_referencia)
