-- uses: current_sales
WITH published AS (
    SELECT 'mask' AS exposed, count(DISTINCT cpf_padronizado) AS students, count(*) AS sales
    FROM current_sales GROUP BY cpf_padronizado[5:11]
    UNION ALL
    SELECT 'mask_postal', count(DISTINCT cpf_padronizado), count(*)
    FROM current_sales GROUP BY cpf_padronizado[5:11], cep_cobranca
    UNION ALL
    SELECT 'postal_month_course', count(DISTINCT cpf_padronizado), count(*)
    FROM current_sales GROUP BY cep_cobranca, mes_referencia, curso
)
SELECT exposed, students, count(*) AS group_count, sum(sales)::BIGINT AS sale_count
FROM published GROUP BY ALL
