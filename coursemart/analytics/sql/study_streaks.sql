-- uses: dated_engagement
WITH paused AS (
    SELECT *, date_diff(
        'month', lag(month_start) OVER (PARTITION BY cpf_padronizado ORDER BY month_start),
        month_start
    ) - 1 AS pause
    FROM dated_engagement WHERE horas_assistidas > 0
), numbered AS (
    SELECT *, count(*) FILTER (pause > 0) OVER (PARTITION BY cpf_padronizado ORDER BY month_start)
                  AS streak
    FROM paused
)
SELECT cpf_padronizado, min(mes_referencia) AS first_month, max(mes_referencia) AS last_month,
       count(*)::INT AS month_count, sum(horas_assistidas ORDER BY month_start) AS total_hours,
       nullif(max(pause), 0)::INT AS pause_before
FROM numbered GROUP BY cpf_padronizado, streak
