SELECT o.*,
       CASE WHEN a.customer_id IS NULL THEN 'no_customer'
            WHEN customer_name || customer_email IS NULL THEN 'null_customer_key'
            WHEN craftsman_name || craftsman_email IS NULL THEN 'null_craftsman_key'
            WHEN product_name || product_description IS NULL OR product_price IS NULL THEN 'null_product_key'
            WHEN order_created_date IS NULL THEN 'null_created_date' END AS reason
FROM craft_products_orders AS o
LEFT JOIN accounts AS a ON a.customer_id = o.customer_id
WHERE reason IS NOT NULL
