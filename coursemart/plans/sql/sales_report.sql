-- uses: enriched_transactions
SELECT * EXCLUDE (delivery_id, reason) FROM enriched_transactions
QUALIFY count(*) FILTER (reason IN ('invalid', 'lookup_failed')) OVER (PARTITION BY delivery_id) = 0
