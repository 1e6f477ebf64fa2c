-- Plain definitions that the reference SQL of several jobs builds on (DuckDB dialect).
WITH accounts AS (
    SELECT * FROM customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_name DESC NULLS LAST, customer_email DESC NULLS LAST,
                 customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) = 1
),
staged_orders AS (
    SELECT * FROM craft_products_orders JOIN accounts USING (customer_id)
),
craftsman_winners AS (
    SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday
    FROM staged_orders
    WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY craftsman_name, craftsman_email
        ORDER BY order_created_date DESC NULLS LAST, order_id DESC NULLS LAST,
                 craftsman_address DESC NULLS LAST, craftsman_birthday DESC NULLS LAST) = 1
),
product_winners AS (
    SELECT product_name, product_description, product_price, product_type
    FROM staged_orders
    WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_name, product_description, product_price
        ORDER BY order_created_date DESC NULLS LAST, order_id DESC NULLS LAST, product_type DESC NULLS LAST) = 1
),
customer_winners AS (
    SELECT customer_name, customer_email, customer_address, customer_birthday
    FROM staged_orders
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_name, customer_email
        ORDER BY order_created_date DESC NULLS LAST, order_id DESC NULLS LAST,
                 customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) = 1
),
craftsman_ids AS (
    SELECT craftsman_name, craftsman_email, min(craftsman_id) AS dwh_craftsman_id FROM d_craftsman GROUP BY ALL
),
product_ids AS (
    SELECT product_name, product_description, product_price, min(product_id) AS dwh_product_id
    FROM d_product GROUP BY ALL
),
customer_ids AS (
    SELECT customer_name, customer_email, min(customer_id) AS dwh_customer_id FROM d_customer GROUP BY ALL
),
resolved_orders AS (
    SELECT *
    FROM craft_products_orders
    LEFT JOIN accounts USING (customer_id)
    LEFT JOIN craftsman_ids USING (craftsman_name, craftsman_email)
    LEFT JOIN product_ids USING (product_name, product_description, product_price)
    LEFT JOIN customer_ids USING (customer_name, customer_email)
),
order_winners AS (
    SELECT * FROM resolved_orders
    WHERE craftsman_name || craftsman_email || customer_name || customer_email IS NOT NULL
      AND product_name || product_description IS NOT NULL
      AND product_price IS NOT NULL AND order_created_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY craftsman_name, craftsman_email, customer_name, customer_email,
                     product_name, product_description, product_price, order_created_date
        ORDER BY order_id DESC NULLS LAST, order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) = 1
),
inserted_orders AS (
    SELECT w.* FROM order_winners AS w
    ANTI JOIN f_order AS f
        ON f.product_id = dwh_product_id AND f.craftsman_id = dwh_craftsman_id
       AND f.customer_id = dwh_customer_id AND f.order_created_date = w.order_created_date
),
overwritten_facts AS (
    SELECT f.order_id, f.product_id, f.craftsman_id, f.customer_id, f.order_created_date,
           if(dwh_product_id IS NULL, f.order_completion_date, w.order_completion_date) AS order_completion_date,
           if(dwh_product_id IS NULL, f.order_status, w.order_status) AS order_status,
           if(dwh_product_id IS NULL OR (f.order_completion_date IS NOT DISTINCT FROM w.order_completion_date
                                         AND f.order_status IS NOT DISTINCT FROM w.order_status),
              f.load_dttm, TIMESTAMP '2026-01-01') AS load_dttm
    FROM f_order AS f
    LEFT JOIN order_winners AS w
        ON f.product_id = dwh_product_id AND f.craftsman_id = dwh_craftsman_id
       AND f.customer_id = dwh_customer_id AND f.order_created_date = w.order_created_date
),
logged AS (
    SELECT coalesce(max(load_dttm), TIMESTAMP '1900-01-01') AS mark, count(*) AS entries FROM mart_load_dates
),
warehouse_stamps AS (
    SELECT 'order' AS entity, order_id AS id, load_dttm FROM f_order
    UNION ALL SELECT 'craftsman', craftsman_id, load_dttm FROM d_craftsman
    UNION ALL SELECT 'product', product_id, load_dttm FROM d_product
    UNION ALL SELECT 'customer', customer_id, load_dttm FROM d_customer
),
priced_facts AS (
    SELECT f.*, coalesce(p.product_price, 0) AS price,
           date_trunc('month', order_created_date) AS month, strftime(order_created_date, '%Y-%m') AS report_period
    FROM f_order AS f LEFT JOIN d_product AS p USING (product_id)
),
purchases AS (
    SELECT * FROM priced_facts WHERE customer_id IS NOT NULL AND order_created_date IS NOT NULL
),
counted_facts AS (
    SELECT f.*, m.craftsman_name, m.craftsman_email, p.product_type, p.product_price,
           c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
           m.load_dttm AS craftsman_dttm, p.load_dttm AS product_dttm, c.load_dttm AS customer_dttm,
           strftime(order_created_date, '%Y-%m') AS report_period,
           (order_completion_date - order_created_date)::INTEGER AS days
    FROM f_order AS f
    JOIN d_craftsman AS m USING (craftsman_id)
    JOIN d_product AS p USING (product_id)
    JOIN d_customer AS c USING (customer_id)
    WHERE order_created_date IS NOT NULL
),
flagged_facts AS (
    SELECT counted_facts.*, load_dttm > mark AS fact_changed, craftsman_dttm > mark AS craftsman_changed,
           customer_dttm > mark AS customer_changed, product_dttm > mark AS product_changed,
           greatest(load_dttm, craftsman_dttm, customer_dttm, product_dttm) > mark AS changed
    FROM counted_facts, logged
),
customer_report AS (
    SELECT customer_id, customer_name, customer_address, customer_birthday::TIMESTAMP AS customer_birthday,
           customer_email,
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
           count(*) FILTER (order_status <> 'done') AS count_order_not_done,
           report_period
    FROM counted_facts
    LEFT JOIN (
        SELECT customer_id, product_type AS top_product_category FROM counted_facts
        WHERE product_type IS NOT NULL GROUP BY customer_id, product_type
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_type) = 1
    ) USING (customer_id)
    LEFT JOIN (
        SELECT customer_id, craftsman_id AS top_craftsman_id FROM counted_facts GROUP BY customer_id, craftsman_id
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, craftsman_id) = 1
    ) USING (customer_id)
    GROUP BY ALL
),
customer_mart AS (
    SELECT * FROM customer_report WHERE COLUMNS(* EXCLUDE (median_time_order_completed)) IS NOT NULL
)
