-- uses: missing_tokens
WITH given AS (
    SELECT seq, report_id,
           CASE WHEN NOT list_contains(tokens, COLUMNS(* EXCLUDE (seq, report_id, tokens)))
                THEN COLUMNS(* EXCLUDE (seq, report_id, tokens)) END
    FROM (SELECT *, (SELECT list(token) FROM missing_tokens) AS tokens FROM pending_report)
), typed AS (
    SELECT seq, report_id,
           CASE WHEN length(id_transacao) <= 50 THEN id_transacao END AS id_transacao,
           CASE WHEN length(cpf_aluno) <= 20 THEN cpf_aluno END AS cpf_aluno,
           CASE WHEN regexp_full_match(data_transacao, '\d{4}-\d\d-\d\d')
                THEN try_cast(data_transacao AS DATE) END AS data_transacao,
           CASE WHEN length(mes_referencia) <= 7 THEN mes_referencia END AS mes_referencia,
           CASE WHEN regexp_full_match(valor, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(valor AS DECIMAL(12, 2)) END AS valor,
           curso,
           CASE WHEN length(cep_cobranca) <= 8 THEN cep_cobranca END AS cep_cobranca,
           cidade,
           CASE WHEN length(uf) <= 2 THEN uf END AS uf,
           bairro,
           CASE lower(venda_em_feriado) WHEN 'true' THEN true WHEN 'false' THEN false
           END AS venda_em_feriado,
           CASE WHEN regexp_full_match(horas_assistidas, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(horas_assistidas AS DECIMAL(10, 2)) END AS horas_assistidas,
           CASE WHEN regexp_full_match(percentual_conclusao,
                                       '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(percentual_conclusao AS DECIMAL(5, 2)) END AS percentual_conclusao,
           CASE WHEN regexp_full_match(
                    data_processamento_utc,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
                THEN try_cast(data_processamento_utc AS TIMESTAMPTZ) END AS data_processamento_utc
    FROM given
)
SELECT typed.*, concat_ws(',',
    if(typed.id_transacao IS NULL, 'id_transacao', NULL),
    if(typed.cpf_aluno IS NULL AND given.cpf_aluno IS NOT NULL, 'cpf_aluno', NULL),
    if(typed.data_transacao IS NULL AND given.data_transacao IS NOT NULL, 'data_transacao', NULL),
    if(typed.mes_referencia IS NULL AND given.mes_referencia IS NOT NULL, 'mes_referencia', NULL),
    if(typed.valor IS NULL AND given.valor IS NOT NULL, 'valor', NULL),
    if(typed.cep_cobranca IS NULL AND given.cep_cobranca IS NOT NULL, 'cep_cobranca', NULL),
    if(typed.uf IS NULL AND given.uf IS NOT NULL, 'uf', NULL),
    if(typed.venda_em_feriado IS NULL AND given.venda_em_feriado IS NOT NULL,
       'venda_em_feriado', NULL),
    if(typed.horas_assistidas IS NULL AND given.horas_assistidas IS NOT NULL,
       'horas_assistidas', NULL),
    if(typed.percentual_conclusao IS NULL AND given.percentual_conclusao IS NOT NULL,
       'percentual_conclusao', NULL),
    if(typed.data_processamento_utc IS NULL AND given.data_processamento_utc IS NOT NULL,
       'data_processamento_utc', NULL)) AS bad_columns
FROM typed JOIN given USING (seq)
