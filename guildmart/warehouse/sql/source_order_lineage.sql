WITH first_facts AS (
    SELECT * FROM f_order
    QUALIFY order_id = min(order_id) OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date)
)
SELECT o.order_id AS source_order_id, o.product_id AS source_product_id, o.order_created_date, o.order_status,
       f.order_id AS fact_id, f.order_status AS fact_status,
       CASE WHEN dwh_product_id IS NULL OR dwh_craftsman_id IS NULL OR dwh_customer_id IS NULL
              OR o.order_created_date IS NULL THEN 'unresolved'
            WHEN f.order_id IS NULL THEN 'not_loaded'
            WHEN f.order_completion_date IS NOT DISTINCT FROM o.order_completion_date
             AND f.order_status IS NOT DISTINCT FROM o.order_status THEN 'current'
            ELSE 'differs' END AS load_state
FROM resolved_orders AS o
LEFT JOIN first_facts AS f
    ON f.product_id = dwh_product_id AND f.craftsman_id = dwh_craftsman_id
   AND f.customer_id = dwh_customer_id AND f.order_created_date = o.order_created_date
