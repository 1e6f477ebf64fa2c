WITH states AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY changed_at DESC, feed_seq DESC) = 1
)
SELECT customer_id, strftime(order_created_date, '%Y-%m') AS report_period, count(*) AS count_order,
       sum(product_price)::DECIMAL(15, 2) AS customer_money, round(sum(product_price) * 0.1)::BIGINT AS platform_money,
       count(*) FILTER (order_status = 'created') AS count_order_created,
       count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
       count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
       count(*) FILTER (order_status = 'done') AS count_order_done,
       count(*) FILTER (order_status <> 'done') AS count_order_not_done
FROM states
WHERE customer_id IS NOT NULL AND order_created_date IS NOT NULL
GROUP BY ALL
