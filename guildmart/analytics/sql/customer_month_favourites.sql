WITH categories AS (
    SELECT customer_id, report_period, product_type, count(*) AS orders FROM counted_facts
    WHERE product_type IS NOT NULL GROUP BY customer_id, report_period, product_type
    QUALIFY row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, product_type) = 1
),
craftsmen AS (
    SELECT customer_id, report_period, craftsman_id, count(*) AS orders FROM counted_facts
    GROUP BY customer_id, report_period, craftsman_id
    QUALIFY row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, craftsman_id) = 1
)
SELECT customer_id, report_period, product_type AS top_product_category,
       coalesce(categories.orders, 0) AS category_orders,
       craftsman_id AS top_craftsman_id, craftsmen.orders AS craftsman_orders,
       product_type IS DISTINCT FROM lag(product_type, 1, product_type) OVER history AS category_changed,
       craftsman_id IS DISTINCT FROM lag(craftsman_id, 1, craftsman_id) OVER history AS craftsman_changed
FROM craftsmen LEFT JOIN categories USING (customer_id, report_period)
WINDOW history AS (PARTITION BY customer_id ORDER BY report_period)
