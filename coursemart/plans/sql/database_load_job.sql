-- uses: load_job
SELECT * FROM load_job
WHERE (length(id_transacao) > 50 OR length(cpf_aluno) > 20 OR length(mes_referencia) > 7
       OR length(cep_cobranca) > 8 OR length(uf) > 2) IS NOT TRUE
