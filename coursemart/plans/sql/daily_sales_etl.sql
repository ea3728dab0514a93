-- uses: loadable_transactions
WITH incoming AS (
    SELECT * EXCLUDE (seq, in_sound_delivery) FROM loadable_transactions WHERE in_sound_delivery
    QUALIFY seq = max(seq) OVER (PARTITION BY id_transacao)
)
SELECT * FROM fato_vendas ANTI JOIN incoming USING (id_transacao)
UNION ALL
SELECT * FROM incoming
