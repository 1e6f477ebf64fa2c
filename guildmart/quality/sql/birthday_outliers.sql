WITH people AS (
    SELECT 'customer' AS role, customer_id AS person_id, customer_birthday AS birthday FROM customers
    UNION ALL SELECT 'craftsman', craftsman_id, craftsman_birthday FROM craft_products_orders
)
SELECT role, person_id, birthday,
       CASE WHEN birthday > DATE '2026-01-01' THEN 'future'
            WHEN birthday > DATE '2008-01-01' THEN 'minor' ELSE 'too_old' END AS finding,
       count(*) AS source_rows
FROM people
WHERE birthday NOT BETWEEN DATE '1916-01-01' AND DATE '2008-01-01'
GROUP BY ALL
