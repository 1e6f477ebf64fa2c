WITH states AS (
    SELECT 'rebuilt' AS state, * FROM flagged_facts
    UNION ALL
    SELECT 'stored', * FROM flagged_facts WHERE NOT fact_changed
),
reports AS (
    SELECT state, customer_id, report_period, customer_name, customer_address,
           customer_birthday::TIMESTAMP AS customer_birthday, customer_email,
           sum(product_price)::DECIMAL(15, 2) AS customer_money,
           round(sum(product_price) * 0.1)::BIGINT AS platform_money,
           count(*) AS count_order,
           (round((sum(product_price) * 100)::BIGINT / count(product_price))::BIGINT * 0.01)::DECIMAL(10, 2)
               AS avg_price_order,
           quantile_cont(days, 0.5)::DECIMAL(10, 1) AS median_time_order_completed,
           top_product_category, top_craftsman_id,
           count(*) FILTER (order_status = 'created') AS count_order_created,
           count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (order_status = 'done') AS count_order_done,
           count(*) FILTER (order_status <> 'done') AS count_order_not_done
    FROM states
    LEFT JOIN (
        SELECT state, customer_id, product_type AS top_product_category FROM states
        WHERE product_type IS NOT NULL GROUP BY state, customer_id, product_type
        QUALIFY row_number() OVER (PARTITION BY state, customer_id ORDER BY count(*) DESC, product_type) = 1
    ) USING (state, customer_id)
    LEFT JOIN (
        SELECT state, customer_id, craftsman_id AS top_craftsman_id FROM states
        GROUP BY state, customer_id, craftsman_id
        QUALIFY row_number() OVER (PARTITION BY state, customer_id ORDER BY count(*) DESC, craftsman_id) = 1
    ) USING (state, customer_id)
    GROUP BY ALL
),
cells AS (
    FROM (SELECT state, customer_id, report_period, COLUMNS(* EXCLUDE (state, customer_id, report_period))::VARCHAR
          FROM reports)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (state, customer_id, report_period))))
)
SELECT customer_id, report_period, 'stale_value' AS finding, column_name,
       s.value AS stored_value, r.value AS rebuilt_value
FROM cells AS s JOIN cells AS r USING (customer_id, report_period, column_name)
WHERE s.state = 'stored' AND r.state = 'rebuilt' AND s.value IS DISTINCT FROM r.value
UNION ALL
SELECT customer_id, report_period, 'missing_row', NULL, NULL, NULL
FROM reports GROUP BY customer_id, report_period HAVING count(*) = 1
