-- Which key gets which id is open, so new_id is left out.
WITH new_keys AS (
    SELECT 'craftsman' AS dimension, craftsman_name AS key_name, craftsman_email AS key_detail,
           NULL::DECIMAL(10, 2) AS key_price
    FROM craftsman_winners ANTI JOIN d_craftsman USING (craftsman_name, craftsman_email)
    UNION ALL
    SELECT 'product', product_name, product_description, product_price
    FROM product_winners ANTI JOIN d_product USING (product_name, product_description, product_price)
    UNION ALL
    SELECT 'customer', customer_name, customer_email, NULL
    FROM customer_winners ANTI JOIN d_customer USING (customer_name, customer_email)
),
used_ids AS (
    SELECT entity, id FROM warehouse_stamps
    UNION ALL
    SELECT unnest(['craftsman', 'product', 'customer']), unnest([craftsman_id, product_id, customer_id]) FROM f_order
)
SELECT *, (SELECT coalesce(max(id), 0) FROM used_ids WHERE entity = dimension) AS last_used_id
FROM new_keys
