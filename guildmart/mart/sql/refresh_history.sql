WITH intervals AS (
    SELECT lag(to_mark) OVER (ORDER BY to_mark NULLS LAST) AS from_mark, to_mark
    FROM (SELECT load_dttm AS to_mark FROM mart_load_dates UNION SELECT NULL)
),
facts AS (SELECT *, min(load_dttm) OVER (PARTITION BY customer_id) AS first_load FROM counted_facts)
SELECT from_mark, to_mark, count(order_id) AS facts, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (load_dttm = first_load) AS new_customers,
       coalesce(sum(product_price), 0)::DECIMAL(20, 2) AS money
FROM intervals
LEFT JOIN facts ON load_dttm > coalesce(from_mark, '-infinity') AND load_dttm <= coalesce(to_mark, 'infinity')
GROUP BY from_mark, to_mark
