WITH craftsmen AS (
    SELECT w.craftsman_name IS NOT NULL AND (d.craftsman_id IS NULL
               OR d.craftsman_address IS DISTINCT FROM w.craftsman_address
               OR d.craftsman_birthday IS DISTINCT FROM w.craftsman_birthday) AS stamped
    FROM d_craftsman AS d FULL JOIN craftsman_winners AS w USING (craftsman_name, craftsman_email)
),
products AS (
    SELECT product_id, product_name, product_description, product_price,
           if(w.product_name IS NULL, d.product_type, w.product_type) AS category,
           product_id IS NULL OR category IS DISTINCT FROM d.product_type AS stamped
    FROM d_product AS d FULL JOIN product_winners AS w USING (product_name, product_description, product_price)
),
buyers AS (
    SELECT customer_id, customer_name, customer_email,
           if(w.customer_name IS NULL, d.customer_address, w.customer_address) AS address,
           if(w.customer_name IS NULL, d.customer_birthday, w.customer_birthday) AS birthday,
           customer_id IS NULL OR address IS DISTINCT FROM d.customer_address
               OR birthday IS DISTINCT FROM d.customer_birthday AS stamped
    FROM d_customer AS d FULL JOIN customer_winners AS w USING (customer_name, customer_email)
),
facts AS (
    SELECT n.order_status, n.order_status IS DISTINCT FROM f.order_status
               OR n.order_completion_date IS DISTINCT FROM f.order_completion_date AS stamped
    FROM overwritten_facts AS n JOIN f_order AS f USING (order_id)
    UNION ALL
    SELECT order_status, true FROM inserted_orders
),
sales AS (
    SELECT customer_id, customer_name, customer_email, address, birthday,
           category, product_price, order_created_date, order_status
    FROM overwritten_facts JOIN d_craftsman USING (craftsman_id) JOIN products USING (product_id)
    JOIN buyers USING (customer_id)
    WHERE order_created_date IS NOT NULL
    UNION ALL
    SELECT dwh_customer_id, customer_name, customer_email, c.customer_address, c.customer_birthday,
           p.product_type, product_price, order_created_date, order_status
    FROM inserted_orders JOIN customer_winners AS c USING (customer_name, customer_email)
    JOIN product_winners AS p USING (product_name, product_description, product_price)
),
refreshed_mart AS (
    SELECT count(*) FILTER (order_status = 'done') AS count_order_done, sum(product_price) AS customer_money
    FROM sales
    WHERE customer_name || customer_email || address IS NOT NULL AND birthday IS NOT NULL
    GROUP BY customer_id, customer_name, customer_email, date_trunc('month', order_created_date)
    QUALIFY sum(count(category)) OVER (PARTITION BY customer_id, customer_name, customer_email) > 0
        AND customer_money IS NOT NULL
),
loaded(table_name, row_count, stamped_rows, done_orders) AS (
    SELECT 'f_order', count(*), count(*) FILTER (stamped), count(*) FILTER (order_status = 'done') FROM facts
    UNION ALL SELECT 'd_craftsman', count(*), count(*) FILTER (stamped), NULL FROM craftsmen
    UNION ALL SELECT 'd_product', count(*), count(*) FILTER (stamped), NULL FROM products
    UNION ALL SELECT 'd_customer', count(*), count(*) FILTER (stamped), NULL FROM buyers
),
log AS (
    SELECT (SELECT least(count(*), 1) FROM warehouse_stamps) AS built, least(sum(stamped_rows), 1) AS refreshed
    FROM loaded
),
figures(stages, table_name, row_count, stamped_rows, done_orders, money) AS (
    SELECT ['built'], 'f_order', count(*), 0, count(*) FILTER (order_status = 'done'), NULL FROM f_order
    UNION ALL SELECT ['built'], 'd_craftsman', count(*), 0, NULL, NULL FROM d_craftsman
    UNION ALL SELECT ['built'], 'd_product', count(*), 0, NULL, NULL FROM d_product
    UNION ALL SELECT ['built'], 'd_customer', count(*), 0, NULL, NULL FROM d_customer
    UNION ALL SELECT ['loaded', 'refreshed'], *, NULL FROM loaded
    UNION ALL
    SELECT ['built', 'loaded'], 'customer_report_datamart', count(*), NULL,
           coalesce(sum(count_order_done), 0), coalesce(sum(customer_money), 0)
    FROM customer_mart
    UNION ALL
    SELECT ['refreshed'], 'customer_report_datamart', count(*), NULL,
           coalesce(sum(count_order_done), 0), coalesce(sum(customer_money), 0)
    FROM refreshed_mart
    UNION ALL SELECT ['built', 'loaded'], 'load_dates_customer_report_datamart', built, 0, NULL, NULL FROM log
    UNION ALL
    SELECT ['refreshed'], 'load_dates_customer_report_datamart', built + refreshed, refreshed, NULL, NULL FROM log
)
SELECT unnest(stages) AS stage, table_name, row_count::BIGINT AS row_count, stamped_rows::BIGINT AS stamped_rows,
       done_orders::BIGINT AS done_orders, money::DECIMAL(20, 2) AS money
FROM figures
