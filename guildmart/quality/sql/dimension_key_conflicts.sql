WITH offers AS (
    SELECT 'craftsman' AS dimension, craftsman_name AS key_name, craftsman_email AS key_detail,
           NULL::DECIMAL(10, 2) AS key_price, [craftsman_address, craftsman_birthday::VARCHAR] AS variant
    FROM staged_orders
    UNION ALL
    SELECT 'product', product_name, product_description, product_price, [product_type]
    FROM staged_orders WHERE product_price IS NOT NULL
    UNION ALL
    SELECT 'customer', customer_name, customer_email, NULL, [customer_address, customer_birthday::VARCHAR]
    FROM customers WHERE customer_id IN (SELECT customer_id FROM craft_products_orders)
)
SELECT dimension, key_name, key_detail, key_price, count(DISTINCT variant) AS variants, count(*) AS source_rows
FROM offers
WHERE key_name IS NOT NULL AND key_detail IS NOT NULL
GROUP BY ALL
HAVING variants > 1
