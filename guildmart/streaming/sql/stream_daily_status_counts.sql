WITH changes AS (
    SELECT order_id, product_id, changed_at, order_status, min(received_at) AS first_received
    FROM order_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT changed_at::DATE AS change_day, order_status, count(*) AS changes,
       count(*) FILTER (first_received > changed_at + INTERVAL 24 HOUR) AS late_changes
FROM changes
GROUP BY ALL
