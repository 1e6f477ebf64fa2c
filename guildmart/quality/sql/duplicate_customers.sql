SELECT *, count(*) OVER same_key AS duplicate_count
FROM customers
WINDOW same_key AS (PARTITION BY customer_id, customer_email, customer_name, customer_birthday)
QUALIFY duplicate_count > 1
