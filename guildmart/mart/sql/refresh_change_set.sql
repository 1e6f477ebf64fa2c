WITH facts AS (
    SELECT 'new' AS state, * FROM flagged_facts
    UNION ALL SELECT 'old', * FROM flagged_facts WHERE NOT fact_changed
),
categories AS (
    SELECT state, customer_id, product_type AS category FROM facts
    WHERE product_type IS NOT NULL GROUP BY state, customer_id, product_type
    QUALIFY row_number() OVER (PARTITION BY state, customer_id ORDER BY count(*) DESC, product_type) = 1
),
craftsmen AS (
    SELECT state, customer_id, craftsman_id AS craftsman FROM facts GROUP BY state, customer_id, craftsman_id
    QUALIFY row_number() OVER (PARTITION BY state, customer_id ORDER BY count(*) DESC, craftsman_id) = 1
),
reports AS (
    SELECT state, customer_id, report_period, category, craftsman,
           count(*) AS orders, sum(product_price)::DECIMAL(15, 2) AS money
    FROM facts LEFT JOIN categories USING (state, customer_id) LEFT JOIN craftsmen USING (state, customer_id)
    GROUP BY ALL
)
SELECT customer_id, report_period, if(o.state IS NULL, 'inserted', 'updated') AS action,
       o.orders AS old_count, n.orders AS new_count, o.money AS old_money, n.money AS new_money,
       o.category AS old_category, n.category AS new_category,
       o.craftsman AS old_craftsman, n.craftsman AS new_craftsman
FROM (SELECT * FROM reports WHERE state = 'new') AS n
LEFT JOIN (SELECT * FROM reports WHERE state = 'old') AS o USING (customer_id, report_period)
WHERE o.orders IS DISTINCT FROM n.orders OR o.category IS DISTINCT FROM n.category
   OR o.craftsman IS DISTINCT FROM n.craftsman
