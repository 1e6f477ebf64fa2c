WITH keys AS (
    SELECT 'craft_products_orders' AS source_table, count(*) AS holders,
           min(craftsman_birthday) AS earliest, max(craftsman_birthday) AS latest
    FROM craft_products_orders GROUP BY craftsman_id, product_id, order_id, customer_id
    UNION ALL
    SELECT 'customers', count(*), min(customer_birthday), max(customer_birthday)
    FROM customers GROUP BY customer_id, customer_email, customer_name, customer_birthday
)
SELECT source_table, count(holders) > 0 AS has_rows, coalesce(sum(holders), 0)::BIGINT AS row_count,
       count(*) FILTER (holders > 1) AS duplicate_keys,
       coalesce(sum(holders) FILTER (holders > 1), 0)::BIGINT AS duplicate_rows,
       min(earliest) AS min_birthday, max(latest) AS max_birthday
FROM (VALUES ('craft_products_orders'), ('customers')) AS names(source_table)
LEFT JOIN keys USING (source_table)
GROUP BY source_table
