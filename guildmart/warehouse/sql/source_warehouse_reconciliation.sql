WITH sides AS (
    SELECT *, true AS in_source FROM staged_orders
    UNION ALL BY NAME
    SELECT * EXCLUDE (load_dttm), false AS in_source
    FROM f_order JOIN d_craftsman USING (craftsman_id) JOIN d_product USING (product_id)
    JOIN d_customer USING (customer_id)
),
identities AS (
    SELECT craftsman_name, craftsman_email, customer_name, customer_email,
           product_name, product_description, product_price, order_created_date,
           coalesce(list({'day': order_completion_date, 'status': order_status}) FILTER (in_source), []) AS offered,
           coalesce(list({'day': order_completion_date, 'status': order_status}) FILTER (NOT in_source), []) AS held
    FROM sides GROUP BY ALL
)
SELECT strftime(order_created_date, '%Y-%m') AS report_period,
       CASE WHEN len(held) = 0 THEN 'source_only' WHEN len(offered) = 0 THEN 'warehouse_only'
            WHEN list_has_any(offered, held) THEN 'equal' ELSE 'different' END AS outcome,
       count(*) AS orders, sum(product_price)::DECIMAL(20, 2) AS money,
       sum(len(offered))::BIGINT AS source_rows, sum(len(held))::BIGINT AS fact_rows
FROM identities
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
