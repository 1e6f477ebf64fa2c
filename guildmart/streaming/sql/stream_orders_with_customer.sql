WITH versions AS (
    SELECT 'feed' AS origin, * FROM customer_feed
    UNION ALL BY NAME SELECT 'extract' AS origin, '-infinity'::TIMESTAMP AS changed_at, * FROM accounts
)
SELECT o.feed_seq, o.changed_at, order_id, product_id, order_status, o.customer_id,
       customer_name, customer_address, customer_birthday, customer_email, coalesce(origin, 'none') AS origin
FROM order_feed AS o
LEFT JOIN versions AS v ON v.customer_id = o.customer_id AND v.changed_at <= o.changed_at
QUALIFY row_number() OVER (PARTITION BY o.feed_seq ORDER BY v.changed_at DESC, v.feed_seq DESC) = 1
