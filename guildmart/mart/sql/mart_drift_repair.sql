WITH matched AS (
    SELECT s.* FROM stored_customer_mart AS s SEMI JOIN customer_mart USING (customer_id, report_period)
    QUALIFY id = min(id) OVER (PARTITION BY customer_id, report_period)
),
repaired AS (
    SELECT matched.id AS prior_id, m.* FROM customer_mart AS m LEFT JOIN matched USING (customer_id, report_period)
),
unchanged AS (
    SELECT * FROM repaired INTERSECT SELECT * FROM matched
)
SELECT *, CASE WHEN prior_id IS NULL THEN 'inserted'
               WHEN prior_id IN (SELECT prior_id FROM unchanged) THEN 'unchanged'
               ELSE 'updated' END AS action
FROM repaired
UNION ALL
SELECT *, 'deleted' FROM stored_customer_mart ANTI JOIN matched USING (id)
