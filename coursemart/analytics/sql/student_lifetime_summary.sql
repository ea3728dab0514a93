-- uses: current_sales, dated_engagement
SELECT cpf_padronizado, count(id_transacao) AS sale_count, count(DISTINCT curso) AS course_count,
       coalesce(sum(valor), 0) AS total_spent, min(data_transacao) AS first_sale,
       max(data_transacao) AS last_sale, count(month_start) AS study_months,
       coalesce(sum(horas_assistidas), 0) AS total_hours,
       strftime(max(month_start), '%Y-%m') AS last_study_month
FROM (FROM current_sales UNION ALL BY NAME FROM dated_engagement WHERE horas_assistidas > 0)
GROUP BY cpf_padronizado
