WITH aged AS (SELECT *, (max(load_dttm) OVER ())::DATE - order_created_date AS age FROM priced_facts)
SELECT craftsman_id, order_status, count(*) AS open_orders,
       count(*) FILTER (age < 8) AS up_to_7_days, count(*) FILTER (age BETWEEN 8 AND 30) AS days_8_to_30,
       count(*) FILTER (age BETWEEN 31 AND 90) AS days_31_to_90, count(*) FILTER (age > 90) AS over_90_days,
       first(order_id ORDER BY age DESC, order_id) AS oldest_order_id, max(age)::INTEGER AS oldest_age_days,
       sum(price)::DECIMAL(20, 2) AS open_money
FROM aged
WHERE craftsman_id IS NOT NULL AND age IS NOT NULL AND order_status IN ('created', 'in progress', 'delivery')
GROUP BY ALL
