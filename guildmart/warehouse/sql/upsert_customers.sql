-- The ids of inserted rows are open, so customer_id is left out.
SELECT d.customer_id AS prior_id, customer_name, customer_email,
       CASE WHEN d.customer_id IS NULL THEN 'inserted'
            WHEN w.customer_name IS NULL THEN 'untouched'
            WHEN d.customer_address IS DISTINCT FROM w.customer_address
              OR d.customer_birthday IS DISTINCT FROM w.customer_birthday THEN 'updated'
            ELSE 'unchanged' END AS action,
       if(action = 'untouched', d.customer_address, w.customer_address) AS customer_address,
       if(action = 'untouched', d.customer_birthday, w.customer_birthday) AS customer_birthday,
       if(action IN ('inserted', 'updated'), TIMESTAMP '2026-01-01', d.load_dttm) AS load_dttm
FROM d_customer AS d
FULL JOIN customer_winners AS w USING (customer_name, customer_email)
