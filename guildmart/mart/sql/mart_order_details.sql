SELECT order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
       craftsman_id, product_id, product_price, product_type, days AS diff_order_date, order_status, report_period
FROM counted_facts
