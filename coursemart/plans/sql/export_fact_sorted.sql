SELECT row_number() OVER (ORDER BY fato_vendas.id_transacao) AS row_no,
       * REPLACE (nullif(id_transacao, '') AS id_transacao, nullif(cpf_aluno, '') AS cpf_aluno,
                  nullif(mes_referencia, '') AS mes_referencia, nullif(curso, '') AS curso,
                  nullif(cep_cobranca, '') AS cep_cobranca, nullif(cidade, '') AS cidade,
                  nullif(uf, '') AS uf, nullif(bairro, '') AS bairro)
FROM fato_vendas
