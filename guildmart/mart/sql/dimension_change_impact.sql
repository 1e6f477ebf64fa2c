WITH refs AS (
    SELECT customer_id, unnest(['craftsman', 'product', 'customer']) AS entity,
           unnest([craftsman_id, product_id, customer_id]) AS id
    FROM counted_facts
),
buyers AS (SELECT entity, id, customer_id, count(*) AS facts FROM refs GROUP BY ALL),
histories AS (SELECT customer_id, count(DISTINCT report_period) AS months FROM counted_facts GROUP BY ALL)
SELECT entity AS dimension, id AS dimension_id, coalesce(sum(facts), 0)::BIGINT AS facts,
       count(customer_id) AS customers, coalesce(sum(months), 0)::BIGINT AS report_rows
FROM warehouse_stamps
LEFT JOIN buyers USING (entity, id)
LEFT JOIN histories USING (customer_id)
WHERE entity <> 'order' AND load_dttm > (SELECT mark FROM logged)
GROUP BY entity, id
