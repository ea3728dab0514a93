-- uses: current_sales, dated_engagement
WITH cohorts AS (
    SELECT cpf_padronizado, min(mes_referencia) AS cohort_month, min(data_transacao) AS first_sale,
           count(*) OVER (PARTITION BY min(mes_referencia)) AS cohort_size
    FROM current_sales GROUP BY cpf_padronizado
)
SELECT cohort_month, date_diff('month', first_sale, month_start)::INT AS months_since,
       count(*) AS active_students, cohort_size, count(*) / cohort_size AS retention
FROM cohorts JOIN dated_engagement USING (cpf_padronizado)
WHERE horas_assistidas > 0 AND mes_referencia >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
