WITH facts AS (
    SELECT *, year(order_created_date)::INTEGER AS order_year, month(order_created_date)::INTEGER AS order_month
    FROM counted_facts
)
SELECT CASE WHEN grouping(order_year) = 1 THEN 'total' WHEN grouping(order_month) = 1 THEN 'year'
            WHEN grouping(product_type) = 1 THEN 'month' ELSE 'category' END AS level,
       order_year, order_month, product_type, count(*) AS count_order,
       count(DISTINCT customer_id) AS customers, count(DISTINCT craftsman_id) AS craftsmen,
       coalesce(sum(product_price), 0)::DECIMAL(20, 2) AS money,
       round(coalesce(sum(product_price), 0) * 0.1)::BIGINT AS platform_money
FROM facts
GROUP BY ROLLUP (order_year, order_month, product_type)
HAVING count(*) > 0
