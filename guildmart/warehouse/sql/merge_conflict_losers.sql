SELECT DISTINCT 'craftsman' AS dimension, craftsman_name AS key_name, craftsman_email AS key_detail,
       NULL::DECIMAL(10, 2) AS key_price,
       o.craftsman_address AS lost_value, w.craftsman_address AS kept_value,
       o.craftsman_birthday AS lost_birthday, w.craftsman_birthday AS kept_birthday
FROM staged_orders AS o JOIN craftsman_winners AS w USING (craftsman_name, craftsman_email)
WHERE o.craftsman_address IS DISTINCT FROM w.craftsman_address
   OR o.craftsman_birthday IS DISTINCT FROM w.craftsman_birthday
UNION ALL
SELECT DISTINCT 'customer', customer_name, customer_email, NULL,
       o.customer_address, w.customer_address, o.customer_birthday, w.customer_birthday
FROM staged_orders AS o JOIN customer_winners AS w USING (customer_name, customer_email)
WHERE o.customer_address IS DISTINCT FROM w.customer_address
   OR o.customer_birthday IS DISTINCT FROM w.customer_birthday
UNION ALL
SELECT DISTINCT 'product', product_name, product_description, product_price, o.product_type, w.product_type, NULL, NULL
FROM staged_orders AS o JOIN product_winners AS w USING (product_name, product_description, product_price)
WHERE o.product_type IS DISTINCT FROM w.product_type
