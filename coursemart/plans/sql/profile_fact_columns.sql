WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fato_vendas)
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string'
                            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE fato_vendas)
)
SELECT column_name, column_no, data_type, count(cells.column_name) AS total_rows,
       count(cells.column_name) - count(written) AS null_rows,
       count(DISTINCT written) AS distinct_values,
       max(length(written)) FILTER (data_type = 'string')::INT AS max_length
FROM described LEFT JOIN cells USING (column_name) GROUP BY ALL
