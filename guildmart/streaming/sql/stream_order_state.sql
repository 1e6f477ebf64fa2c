SELECT * EXCLUDE (feed_seq, changed_at, received_at), changed_at,
       min(changed_at) OVER line AS first_changed_at, count(*) OVER line AS deliveries
FROM order_feed
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
WINDOW line AS (PARTITION BY order_id, product_id)
QUALIFY row_number() OVER (line ORDER BY changed_at DESC, feed_seq DESC) = 1
