WITH facts AS (
    SELECT customer_id AS prior_customer_id, customer_name, customer_email,
           order_created_date, order_status, product_price
    FROM overwritten_facts JOIN d_craftsman USING (craftsman_id) JOIN d_product USING (product_id)
    JOIN d_customer USING (customer_id)
    UNION ALL
    SELECT dwh_customer_id, customer_name, customer_email, order_created_date, order_status, product_price
    FROM inserted_orders
)
SELECT prior_customer_id, customer_name, customer_email, strftime(order_created_date, '%Y-%m') AS report_period,
       count(*) AS count_order, count(*) FILTER (order_status = 'done') AS count_order_done,
       sum(product_price)::DECIMAL(15, 2) AS customer_money, round(sum(product_price) * 0.1)::BIGINT AS platform_money
FROM facts
WHERE order_created_date IS NOT NULL
GROUP BY ALL
