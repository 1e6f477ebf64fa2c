WITH RECURSIVE visits AS (
    SELECT lag(craftsman_id) OVER (PARTITION BY customer_id ORDER BY order_created_date, order_id) AS source,
           craftsman_id AS target
    FROM f_order WHERE customer_id IS NOT NULL AND craftsman_id IS NOT NULL AND order_created_date IS NOT NULL
),
moves AS (SELECT * FROM visits WHERE source <> target),
nodes AS (
    SELECT craftsman_id, count(*) OVER () AS size,
           (SELECT count(*) FROM moves WHERE target = craftsman_id) AS in_weight,
           (SELECT count(*) FROM moves WHERE source = craftsman_id) AS out_weight
    FROM (SELECT DISTINCT target AS craftsman_id FROM visits)
),
scores AS (
    SELECT 0 AS step, 1::DOUBLE / size AS score, * FROM nodes
    UNION ALL
    SELECT step + 1,
           0.15::DOUBLE / size + 0.85 * (coalesce(inflow, 0) + sum(if(out_weight = 0, score, 0)) OVER () / size),
           craftsman_id, size, in_weight, out_weight
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score / out_weight) AS inflow FROM scores JOIN moves ON source = craftsman_id GROUP BY target
    ) ON target = craftsman_id
    WHERE step < 20
)
SELECT craftsman_id, score, in_weight, out_weight FROM scores WHERE step = 20
