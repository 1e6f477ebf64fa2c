WITH facts AS (
    SELECT f.order_id AS prior_order_id, f.*, m.* EXCLUDE (craftsman_id, load_dttm),
           p.* EXCLUDE (product_id, load_dttm), c.* EXCLUDE (customer_id, load_dttm)
    FROM overwritten_facts AS f
    LEFT JOIN d_craftsman AS m ON m.craftsman_id = f.craftsman_id
    LEFT JOIN d_product AS p ON p.product_id = f.product_id
    LEFT JOIN d_customer AS c ON c.customer_id = f.customer_id
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2026-01-01' AS load_dttm FROM inserted_orders
)
SELECT prior_order_id, order_created_date, order_completion_date, order_status, load_dttm,
       craftsman_name, craftsman_email,
       if(m.craftsman_name IS NULL, f.craftsman_address, m.craftsman_address) AS craftsman_address,
       if(m.craftsman_name IS NULL, f.craftsman_birthday, m.craftsman_birthday) AS craftsman_birthday,
       product_name, product_description, product_price,
       if(p.product_name IS NULL, f.product_type, p.product_type) AS product_type,
       customer_name, customer_email,
       if(c.customer_name IS NULL, f.customer_address, c.customer_address) AS customer_address,
       if(c.customer_name IS NULL, f.customer_birthday, c.customer_birthday) AS customer_birthday
FROM facts AS f
LEFT JOIN craftsman_winners AS m USING (craftsman_name, craftsman_email)
LEFT JOIN product_winners AS p USING (product_name, product_description, product_price)
LEFT JOIN customer_winners AS c USING (customer_name, customer_email)
