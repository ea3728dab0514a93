-- uses: clean_transactions
WITH asked AS (
    SELECT *, row_number() OVER (PARTITION BY ano ORDER BY attempt) AS requests,
           coalesce(http_status IN (429, 500, 502, 503, 504), true) AS passing
    FROM (SELECT DISTINCT * FROM holiday_responses)
    QUALIFY requests <= 4
), last_used AS (
    SELECT *, CASE WHEN http_status = 200 THEN try_cast(response_body AS JSON) END AS body
    FROM asked
    QUALIFY requests = coalesce(min(requests) FILTER (NOT passing) OVER (PARTITION BY ano),
                                max(requests) OVER (PARTITION BY ano))
), flattened AS (
    SELECT ano, requests, json_extract_string(body, '$[*].date') AS dates,
           json_type(body) = 'ARRAY' AND json_array_length(body)
               = len([1 FOR kind IN json_type(body, '$[*].date') IF kind = 'VARCHAR']) AS complete
    FROM last_used
)
SELECT ano, CASE WHEN complete THEN 'found' ELSE 'failed' END AS outcome,
       coalesce(requests, 1)::INT AS requests,
       CASE WHEN complete THEN coalesce(array_to_string(list_sort(list_distinct(dates)), ','), '')
       END AS datas
FROM (SELECT year(data_transacao) AS ano FROM clean_transactions
      EXCEPT SELECT ano FROM holiday_cache)
LEFT JOIN flattened USING (ano)
