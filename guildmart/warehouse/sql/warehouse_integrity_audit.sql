WITH keyed AS (
    SELECT 'd_craftsman' AS table_name, craftsman_id AS row_id, [craftsman_name, craftsman_email] AS parts
    FROM d_craftsman
    UNION ALL SELECT 'd_customer', customer_id, [customer_name, customer_email] FROM d_customer
    UNION ALL SELECT 'd_product', product_id, [product_name, product_description, product_price::VARCHAR] FROM d_product
    UNION ALL
    SELECT 'f_order', order_id, [product_id, craftsman_id, customer_id]::VARCHAR[] || [order_created_date::VARCHAR]
    FROM f_order
),
refs AS (
    SELECT order_id, unnest(['craftsman', 'product', 'customer']) AS entity,
           unnest([craftsman_id, product_id, customer_id]) AS id
    FROM f_order
)
SELECT table_name, row_id, 'repeated_key' AS rule, min(row_id) OVER same_key AS first_row_id
FROM keyed WHERE list_count(parts) = len(parts)
WINDOW same_key AS (PARTITION BY table_name, parts)
QUALIFY count(*) OVER same_key > 1
UNION ALL
SELECT table_name, row_id, 'null_key', NULL FROM keyed WHERE list_count(parts) < len(parts)
UNION ALL
SELECT 'f_order', order_id, 'missing_' || entity, NULL
FROM refs ANTI JOIN warehouse_stamps USING (entity, id) WHERE id IS NOT NULL
