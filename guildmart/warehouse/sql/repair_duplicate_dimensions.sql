SELECT order_id,
       product_id AS old_product_id, coalesce(dwh_product_id, product_id) AS new_product_id,
       craftsman_id AS old_craftsman_id, coalesce(dwh_craftsman_id, craftsman_id) AS new_craftsman_id,
       customer_id AS old_customer_id, coalesce(dwh_customer_id, customer_id) AS new_customer_id
FROM f_order
LEFT JOIN d_product USING (product_id)
LEFT JOIN d_craftsman USING (craftsman_id)
LEFT JOIN d_customer USING (customer_id)
LEFT JOIN product_ids USING (product_name, product_description, product_price)
LEFT JOIN craftsman_ids USING (craftsman_name, craftsman_email)
LEFT JOIN customer_ids USING (customer_name, customer_email)
WHERE dwh_product_id <> product_id OR dwh_craftsman_id <> craftsman_id OR dwh_customer_id <> customer_id
