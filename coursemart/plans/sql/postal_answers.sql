-- What asking for each recorded code comes to. A code that is not here does not exist.
WITH asked AS (
    SELECT *, row_number() OVER (PARTITION BY cep ORDER BY attempt) AS requests,
           coalesce(http_status IN (429, 500, 502, 503, 504), true) AS passing
    FROM (SELECT DISTINCT * FROM postal_responses)
    QUALIFY requests <= 4
), last_used AS (
    SELECT *, CASE WHEN http_status = 200 THEN try_cast(response_body AS JSON) END AS body
    FROM asked
    QUALIFY requests = coalesce(min(requests) FILTER (NOT passing) OVER (PARTITION BY cep),
                                max(requests) OVER (PARTITION BY cep))
), flattened AS (
    SELECT *, [CASE WHEN json_type(body, '$.' || name) = 'VARCHAR'
                    THEN nullif(json_extract_string(body, '$.' || name), '') END
               FOR name IN ['city', 'cidade', 'state', 'uf', 'neighborhood', 'bairro']] AS given
    FROM last_used
)
SELECT cep,
       CASE WHEN json_type(body) = 'OBJECT' THEN 'found'
            WHEN http_status = 404 THEN 'not_found' ELSE 'failed' END AS outcome,
       requests::INT AS requests, coalesce(given[1], given[2]) AS cidade,
       coalesce(given[3], given[4]) AS uf, coalesce(given[5], given[6]) AS bairro
FROM flattened
