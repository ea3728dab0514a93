SELECT curso, count(*) AS sale_count, count(horas_assistidas) AS measured_count,
       sum(horas_assistidas)::DOUBLE / count(horas_assistidas) AS mean_hours,
       median(percentual_conclusao::DECIMAL(9, 3))::DOUBLE AS median_completion,
       coalesce(sum(valor) FILTER (coalesce(horas_assistidas, 0) <= 0), 0) AS idle_revenue
FROM fato_vendas GROUP BY curso
