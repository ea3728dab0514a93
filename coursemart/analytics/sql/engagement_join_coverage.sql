-- uses: current_sales, clean_engagement
SELECT mes_referencia, regexp_full_match(mes_referencia, '\d{4}-(0[1-9]|1[0-2])') AS well_formed,
       count(*) FILTER (sales IS NOT NULL AND seq IS NOT NULL) AS matched_students,
       count(*) FILTER (seq IS NULL) AS sales_only_students,
       count(*) FILTER (sales IS NULL) AS engagement_only_students,
       coalesce(sum(sales), 0)::BIGINT AS sale_count,
       coalesce(sum(sales) FILTER (seq IS NOT NULL), 0)::BIGINT AS matched_sales
FROM (SELECT cpf_padronizado, mes_referencia, count(*) AS sales FROM current_sales GROUP BY ALL)
FULL JOIN clean_engagement USING (cpf_padronizado, mes_referencia)
GROUP BY ALL
