SELECT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status,
       TIMESTAMP '2026-01-01' AS load_dttm
FROM craft_products_orders
