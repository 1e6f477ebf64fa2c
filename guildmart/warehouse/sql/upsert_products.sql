-- The ids of inserted rows are open, so product_id is left out.
SELECT d.product_id AS prior_id, product_name, product_description, product_price,
       CASE WHEN d.product_id IS NULL THEN 'inserted'
            WHEN w.product_name IS NULL THEN 'untouched'
            WHEN d.product_type IS DISTINCT FROM w.product_type THEN 'updated'
            ELSE 'unchanged' END AS action,
       if(action = 'untouched', d.product_type, w.product_type) AS product_type,
       if(action IN ('inserted', 'updated'), TIMESTAMP '2026-01-01', d.load_dttm) AS load_dttm
FROM d_product AS d
FULL JOIN product_winners AS w USING (product_name, product_description, product_price)
