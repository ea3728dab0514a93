SELECT seq,
       CASE WHEN d <> '' THEN right('00000000' || d, 8) END AS cep_cobranca,
       CASE WHEN d = '' THEN 'missing' WHEN length(d) < 8 THEN 'padded'
            WHEN length(d) = 8 THEN 'kept' ELSE 'cut' END AS treatment
FROM (
    SELECT seq, regexp_replace(coalesce(cep_cobranca, ''), '[^0-9]', '', 'g') AS d
    FROM transaction_feed
)
