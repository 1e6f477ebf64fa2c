WITH links AS (
    SELECT 'craftsman' AS dimension, s.craftsman_id AS source_id, d.craftsman_id AS warehouse_id
    FROM craft_products_orders AS s LEFT JOIN d_craftsman AS d USING (craftsman_name, craftsman_email)
    UNION
    SELECT 'product', s.product_id, d.product_id
    FROM craft_products_orders AS s LEFT JOIN d_product AS d USING (product_name, product_description, product_price)
    UNION
    SELECT 'customer', s.customer_id, d.customer_id
    FROM customers AS s LEFT JOIN d_customer AS d USING (customer_name, customer_email)
)
SELECT *, count(warehouse_id) OVER (PARTITION BY dimension, source_id) AS warehouse_ids,
       count(warehouse_id) OVER (PARTITION BY dimension, warehouse_id) AS source_ids
FROM links
WHERE source_id IS NOT NULL
QUALIFY warehouse_id IS NOT NULL OR warehouse_ids = 0
