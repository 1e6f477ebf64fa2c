WITH active AS (SELECT DISTINCT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS since FROM purchases),
carried AS (SELECT customer_id, month + INTERVAL 1 MONTH AS month, true AS was_active FROM active),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM active)
SELECT strftime(month, '%Y-%m') AS report_period, count(since) AS active_customers,
       count(*) FILTER (since = month) AS new_customers,
       count(since) FILTER (was_active) AS retained_customers,
       count(*) FILTER (since < month AND was_active IS NULL) AS returning_customers,
       count(was_active) FILTER (since IS NULL) AS lapsed_customers
FROM calendar
LEFT JOIN (SELECT * FROM active FULL JOIN carried USING (customer_id, month)) USING (month)
GROUP BY report_period
