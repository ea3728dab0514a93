WITH texts AS (
    SELECT seq,
           regexp_replace(replace(replace(valor_brl, 'R$', ''), ' ', ''),
                          '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare,
           CASE WHEN contains(bare, ',') THEN replace(replace(bare, '.', ''), ',', '.')
                ELSE bare END AS written
    FROM transaction_feed
)
SELECT seq,
       CASE WHEN regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(written AS DECIMAL(18, 2)) END AS valor
FROM texts
