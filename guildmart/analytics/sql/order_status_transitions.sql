WITH changes AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM
            lag(order_status) OVER (PARTITION BY order_id, product_id ORDER BY changed_at, feed_seq)
),
steps AS (
    SELECT order_status AS from_status, lead(order_status) OVER line AS to_status,
           epoch_us(lead(changed_at) OVER line) - epoch_us(changed_at) AS microseconds
    FROM changes WINDOW line AS (PARTITION BY order_id, product_id ORDER BY changed_at, feed_seq)
)
SELECT from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       quantile_cont(microseconds, 0.5) / 1e6 AS median_seconds, max(microseconds) / 1e6 AS max_seconds
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
