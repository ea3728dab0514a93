WITH shapes (priority, pattern, year_at, month_at, day_at) AS (
    VALUES (1, '[1-9]\d{3}-\d\d?-\d\d?', 1, 2, 3),
           (2, '\d\d?/\d\d?/[1-9]\d{3}', 3, 2, 1),
           (3, '[1-9]\d{3}/\d\d?/\d\d?', 1, 2, 3),
           (4, '\d\d?-\d\d?-[1-9]\d{3}', 3, 2, 1),
           (5, '\d\d?/\d\d?/[1-9]\d{3} ([01]?\d|2[0-3])(:[0-5]\d){1,2}', 3, 2, 1),
           (6, '[1-9]\d{3}-\d\d?-\d\d?[ T]([01]?\d|2[0-3])(:[0-5]\d){1,2}', 1, 2, 3),
           (7, '\d\d?\.\d\d?\.[1-9]\d{3}', 3, 2, 1),
           (8, '[1-9]\d{7}', 1, 2, 3),
           (9, '\d\d?/\d\d?/\d\d', 3, 2, 1),
           (10, '\d\d?/\d\d?/[1-9]\d{3}', 3, 1, 2),
           (11, '\d\d? [A-Za-z]{3} [1-9]\d{3}', 3, 2, 1)
), trimmed AS (
    SELECT seq,
           regexp_replace(data_transacao, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS written
    FROM transaction_feed
), texts AS (
    SELECT DISTINCT written,
           CASE WHEN regexp_full_match(written, '\d{8}')
                THEN [written[1:4], written[5:6], written[7:8]]
                ELSE regexp_extract_all(lower(written), '\d+|[a-z]{3}') END AS parts
    FROM trimmed
), readings AS (
    SELECT written, priority,
           try_strptime(
               lpad(parts[year_at], 4, '20') || '-' || parts[month_at] || '-' || parts[day_at],
               ['%Y-%m-%d', '%Y-%b-%d']
           )::DATE AS sold
    FROM texts JOIN shapes ON regexp_full_match(written, pattern)
), chosen AS (
    SELECT written, min(priority) AS priority, arg_min(sold, priority) AS sold
    FROM readings WHERE sold IS NOT NULL GROUP BY written
)
SELECT seq, sold AS data_transacao, strftime(sold, '%Y-%m') AS mes_referencia,
       CASE WHEN priority <= 4 THEN 'strict' WHEN priority > 4 THEN 'loose'
            ELSE 'none' END AS reading
FROM trimmed LEFT JOIN chosen USING (written)
