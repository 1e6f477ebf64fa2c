WITH aged AS (
    SELECT *, year(order_created_date) - year(customer_birthday)
              - if(strftime(order_created_date, '%m%d') < strftime(customer_birthday, '%m%d'), 1, 0) AS age
    FROM counted_facts
),
cells AS (
    SELECT CASE WHEN age IS NULL OR age < 0 OR age > 110 THEN 'unknown' WHEN age < 18 THEN '0-17'
                WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
                ELSE '60+' END AS age_band,
           product_type, count(*) AS count_order, count(DISTINCT customer_id) AS customers,
           coalesce(sum(product_price), 0)::DECIMAL(20, 2) AS money
    FROM aged GROUP BY ALL
)
SELECT *, count_order / sum(count_order) OVER (PARTITION BY age_band) AS band_share FROM cells
