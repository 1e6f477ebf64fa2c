-- The ids of inserted rows are open, so order_id is left out.
WITH winners AS (
    SELECT dwh_product_id AS product_id, dwh_craftsman_id AS craftsman_id, dwh_customer_id AS customer_id,
           order_created_date, order_completion_date, order_status
    FROM order_winners WHERE COLUMNS('^dwh_') IS NOT NULL
)
SELECT f.order_id AS prior_id, product_id, craftsman_id, customer_id, order_created_date,
       CASE WHEN f.order_id IS NULL THEN 'inserted'
            WHEN w.product_id IS NULL THEN 'untouched'
            WHEN f.order_completion_date IS DISTINCT FROM w.order_completion_date
              OR f.order_status IS DISTINCT FROM w.order_status THEN 'updated'
            ELSE 'unchanged' END AS action,
       if(action = 'untouched', f.order_completion_date, w.order_completion_date) AS order_completion_date,
       if(action = 'untouched', f.order_status, w.order_status) AS order_status,
       if(action IN ('inserted', 'updated'), TIMESTAMP '2026-01-01', f.load_dttm) AS load_dttm
FROM f_order AS f
FULL JOIN winners AS w USING (product_id, craftsman_id, customer_id, order_created_date)
