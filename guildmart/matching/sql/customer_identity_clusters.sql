WITH RECURSIVE people AS (
    SELECT customer_id, customer_birthday,
           nullif(lower(trim(customer_name, ' ')), '') AS name, nullif(lower(trim(customer_email, ' ')), '') AS email
    FROM d_customer
),
links AS (
    SELECT a.customer_id AS near, b.customer_id AS far FROM people AS a JOIN people AS b USING (email)
    UNION SELECT a.customer_id, b.customer_id FROM people AS a JOIN people AS b USING (name, customer_birthday)
),
reached AS (
    SELECT customer_id, customer_id AS member FROM people
    UNION SELECT customer_id, far FROM reached JOIN links ON near = member
),
orders AS (SELECT customer_id AS member, count(*) AS orders FROM f_order GROUP BY ALL)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size,
       coalesce(sum(orders), 0)::BIGINT AS cluster_orders
FROM reached LEFT JOIN orders USING (member)
GROUP BY customer_id
