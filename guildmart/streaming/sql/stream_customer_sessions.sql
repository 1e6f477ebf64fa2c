WITH events AS (
    SELECT customer_id, order_id, product_id, changed_at, coalesce(max(product_price), 0) AS price,
           lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS previous
    FROM order_feed
    WHERE order_status = 'created' AND customer_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY customer_id, order_id, product_id, changed_at
),
numbered AS (
    SELECT *, count(*) FILTER (changed_at > previous + INTERVAL 30 MINUTE)
              OVER (PARTITION BY customer_id ORDER BY changed_at) AS pauses
    FROM events
)
SELECT customer_id, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS lines,
       count(DISTINCT order_id) AS orders, sum(price)::DECIMAL(20, 2) AS money
FROM numbered
GROUP BY customer_id, pauses
