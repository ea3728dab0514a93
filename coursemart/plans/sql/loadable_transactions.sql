-- The feed rows that the fact table can hold, in its types, and whether their whole delivery is.
-- uses: enriched_transactions
SELECT * EXCLUDE (delivery_id, reason) REPLACE (
           try_cast(valor AS DECIMAL(12, 2)) AS valor,
           try_cast(horas_assistidas::VARCHAR AS DECIMAL(10, 2)) AS horas_assistidas,
           try_cast(percentual_conclusao::VARCHAR AS DECIMAL(5, 2)) AS percentual_conclusao),
       count(reason) OVER (PARTITION BY delivery_id) = 0 AS in_sound_delivery
FROM enriched_transactions
QUALIFY reason IS NULL
