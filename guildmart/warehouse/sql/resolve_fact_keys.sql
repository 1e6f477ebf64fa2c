SELECT order_id, order_created_date, order_completion_date, order_status,
       dwh_product_id, dwh_craftsman_id, dwh_customer_id,
       dwh_product_id IS NOT NULL AND dwh_craftsman_id IS NOT NULL AND dwh_customer_id IS NOT NULL AS resolved
FROM resolved_orders
