SELECT product_id, craftsman_id, customer_id, order_created_date,
       count(DISTINCT order_id) AS order_count, count(*) AS source_rows, max(order_id) AS kept_order_id,
       count(DISTINCT [order_completion_date::VARCHAR, order_status]) AS states
FROM craft_products_orders
WHERE COLUMNS(['product_id', 'craftsman_id', 'customer_id', 'order_created_date']) IS NOT NULL
GROUP BY ALL
HAVING order_count > 1
