WITH cohorts AS (
    SELECT customer_id, min(month) AS first_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM purchases GROUP BY customer_id
)
SELECT strftime(first_month, '%Y-%m') AS cohort, date_diff('month', first_month, month)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       count(*) AS count_order, sum(price)::DECIMAL(20, 2) AS money
FROM purchases JOIN cohorts USING (customer_id)
GROUP BY cohort, months_since, cohort_size
