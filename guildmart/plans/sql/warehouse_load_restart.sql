WITH counts(table_name, rows_before, rows_inserted) AS (
    SELECT 'f_order', (SELECT count(*) FROM f_order), count(*) FROM inserted_orders
    UNION ALL
    SELECT 'd_craftsman', (SELECT count(*) FROM d_craftsman), count(*)
    FROM craftsman_winners ANTI JOIN d_craftsman USING (craftsman_name, craftsman_email)
    UNION ALL
    SELECT 'd_product', (SELECT count(*) FROM d_product), count(*)
    FROM product_winners ANTI JOIN d_product USING (product_name, product_description, product_price)
    UNION ALL
    SELECT 'd_customer', (SELECT count(*) FROM d_customer), count(*)
    FROM customer_winners ANTI JOIN d_customer USING (customer_name, customer_email)
)
SELECT *, rows_before + rows_inserted AS rows_after, 0::BIGINT AS rows_changed_last_run
FROM counts
