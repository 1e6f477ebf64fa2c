WITH completed AS (
    SELECT strftime(order_created_date, '%Y-%m') AS report_period, product_type,
           (order_completion_date - order_created_date)::INTEGER AS days
    FROM f_order JOIN d_product USING (product_id)
)
SELECT report_period, product_type, count(*) AS completed_orders,
       quantile_cont(days, 0.5::DOUBLE) AS p50_days, quantile_cont(days, 0.9::DOUBLE) AS p90_days,
       quantile_cont(days, 0.99::DOUBLE) AS p99_days, avg(days) AS mean_days, max(days) AS max_days
FROM completed
WHERE days IS NOT NULL
GROUP BY ALL
