WITH winners AS (
    SELECT dwh_product_id AS product_id, dwh_craftsman_id AS craftsman_id, dwh_customer_id AS customer_id,
           order_created_date, order_completion_date, order_status, feed_seq
    FROM order_feed
    JOIN accounts USING (customer_id)
    JOIN craftsman_ids USING (craftsman_name, craftsman_email)
    JOIN product_ids USING (product_name, product_description, product_price)
    JOIN customer_ids USING (customer_name, customer_email)
    WHERE order_created_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dwh_product_id, dwh_craftsman_id, dwh_customer_id, order_created_date
        ORDER BY changed_at DESC, feed_seq DESC) = 1
)
SELECT f.order_id AS prior_id, product_id, craftsman_id, customer_id, order_created_date,
       if(feed_seq IS NULL, f.order_completion_date, w.order_completion_date) AS order_completion_date,
       if(feed_seq IS NULL, f.order_status, w.order_status) AS order_status,
       CASE WHEN f.order_id IS NULL THEN 'inserted'
            WHEN feed_seq IS NULL THEN 'untouched'
            WHEN f.order_completion_date IS DISTINCT FROM w.order_completion_date
              OR f.order_status IS DISTINCT FROM w.order_status THEN 'updated'
            ELSE 'unchanged' END AS action
FROM f_order AS f FULL JOIN winners AS w USING (product_id, craftsman_id, customer_id, order_created_date)
