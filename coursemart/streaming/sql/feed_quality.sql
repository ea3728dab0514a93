-- uses: checked_transactions
SELECT arrival_day, count(*) AS total_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND valor IS NULL) AS unpriced_rows,
       count(*) FILTER (is_valid AND data_transacao < arrival_day - 7) AS late_rows,
       count(*) FILTER (is_valid AND data_transacao > arrival_day) AS future_rows,
       invalid_rows / total_rows AS invalid_share
FROM (
    SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS arrival_day, bad_fields = '' AS is_valid
    FROM checked_transactions
)
GROUP BY arrival_day
