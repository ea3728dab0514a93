-- uses: current_sales
WITH ranked AS (
    SELECT id_transacao, curso, valor, count(*) OVER (PARTITION BY curso) AS amounts,
           row_number() OVER (PARTITION BY curso ORDER BY valor) AS place
    FROM current_sales WHERE valor > 0 AND curso IS NOT NULL
)
SELECT id_transacao, curso, valor, median_valor,
       if(valor < median_valor, 'low', 'high') AS direction
FROM ranked
JOIN (SELECT curso, valor AS median_valor FROM ranked WHERE place = ceil(amounts / 2)) USING (curso)
WHERE valor::DECIMAL(38, 2) * 10 < median_valor OR valor > median_valor::DECIMAL(38, 2) * 10
