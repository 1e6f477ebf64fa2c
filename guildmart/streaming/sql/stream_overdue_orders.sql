WITH created AS (
    SELECT order_id, product_id, craftsman_id, customer_id,
           changed_at AS created_at, changed_at + INTERVAL 504 HOUR AS deadline
    FROM order_feed
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_status = 'created'
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY changed_at, feed_seq) = 1
),
closed AS (
    SELECT order_id, product_id, min(changed_at) AS closed_at
    FROM order_feed WHERE order_status IN ('done', 'cancelled') GROUP BY ALL
)
SELECT * FROM created LEFT JOIN closed USING (order_id, product_id)
WHERE deadline <= (SELECT max(changed_at) FROM order_feed) AND coalesce(closed_at > deadline, true)
