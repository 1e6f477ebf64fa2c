SELECT received_at::DATE AS received_day, count(*) AS deliveries,
       count(*) FILTER (craftsman_name || craftsman_email || product_name || product_description IS NULL
                        OR product_price IS NULL OR order_created_date IS NULL) AS null_keys,
       count(*) FILTER (a.customer_id IS NULL) AS unknown_customers,
       count(*) FILTER (coalesce(order_status, '') NOT IN ('created', 'in progress', 'delivery', 'done'))
           AS unlisted_statuses,
       count(*) FILTER (craftsman_birthday > received_at::DATE) AS future_birthdays,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_rows
FROM order_feed AS o
LEFT JOIN accounts AS a ON a.customer_id = o.customer_id
GROUP BY received_day
