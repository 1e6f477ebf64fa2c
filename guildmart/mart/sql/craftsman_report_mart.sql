WITH categories AS (
    SELECT craftsman_id, product_type AS top_product_category FROM counted_facts
    WHERE product_type IS NOT NULL GROUP BY craftsman_id, product_type
    QUALIFY row_number() OVER (PARTITION BY craftsman_id ORDER BY count(*) DESC, product_type) = 1
),
regulars AS (
    SELECT craftsman_id, customer_id AS top_customer_id FROM counted_facts GROUP BY craftsman_id, customer_id
    QUALIFY row_number() OVER (PARTITION BY craftsman_id ORDER BY count(*) DESC, customer_id) = 1
)
SELECT craftsman_id, report_period, craftsman_name, craftsman_email,
       sum(product_price)::DECIMAL(15, 2) AS order_money,
       round(sum(product_price) * 0.1)::BIGINT AS platform_money,
       count(*) AS count_order, count(DISTINCT customer_id) AS count_customer,
       (round((sum(product_price) * 100)::BIGINT / count(product_price))::BIGINT * 0.01)::DECIMAL(10, 2)
           AS avg_price_order,
       quantile_cont(days, 0.5)::DECIMAL(10, 1) AS median_time_order_completed,
       count(*) FILTER (order_status = 'created') AS count_order_created,
       count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
       count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
       count(*) FILTER (order_status = 'done') AS count_order_done,
       count(*) FILTER (order_status <> 'done') AS count_order_not_done,
       top_product_category, top_customer_id
FROM counted_facts
LEFT JOIN categories USING (craftsman_id)
LEFT JOIN regulars USING (craftsman_id)
GROUP BY ALL
