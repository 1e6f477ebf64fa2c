WITH kinds AS (
    SELECT customer_id,
           CASE WHEN NOT bool_or(changed) THEN 'untouched' WHEN bool_and(fact_changed) THEN 'new' ELSE 'updated' END
               AS kind
    FROM flagged_facts GROUP BY customer_id
)
SELECT kind, count(DISTINCT customer_id) AS customers,
       count(m.count_order) AS mart_rows, count(*) - count(m.count_order) AS rejected_rows,
       sum(r.count_order)::BIGINT AS orders, coalesce(sum(r.customer_money), 0)::DECIMAL(20, 2) AS money
FROM customer_report AS r
JOIN kinds USING (customer_id)
LEFT JOIN customer_mart AS m USING (customer_id, report_period)
GROUP BY kind
