WITH links AS (
    SELECT customer_id, craftsman_id, count(*) OVER (PARTITION BY craftsman_id) AS customers
    FROM f_order WHERE customer_id IS NOT NULL AND craftsman_id IS NOT NULL GROUP BY customer_id, craftsman_id
)
SELECT a.craftsman_id AS craftsman_a, b.craftsman_id AS craftsman_b, count(*) AS shared_customers,
       a.customers AS customers_a, b.customers AS customers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM links) / (a.customers * b.customers) AS lift
FROM links AS a JOIN links AS b ON a.customer_id = b.customer_id AND a.craftsman_id < b.craftsman_id
GROUP BY a.craftsman_id, b.craftsman_id, a.customers, b.customers
HAVING count(*) >= 3
