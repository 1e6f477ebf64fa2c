WITH totals AS (
    SELECT customer_id, (max(max(order_created_date)) OVER () - max(order_created_date))::INTEGER AS recency_days,
           count(*) AS frequency, sum(price)::DECIMAL(20, 2) AS money
    FROM purchases GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY money) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM totals
