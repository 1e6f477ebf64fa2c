WITH counts AS (
    SELECT changed_at::DATE - back::INTEGER AS window_start, craftsman_id,
           count(DISTINCT (order_id, product_id)) AS new_lines
    FROM order_feed, range(7) AS days(back)
    WHERE order_status = 'created' AND order_id IS NOT NULL AND product_id IS NOT NULL AND craftsman_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY new_lines DESC, craftsman_id))::INTEGER AS "position",
       craftsman_id, new_lines
FROM counts
QUALIFY "position" <= 10
