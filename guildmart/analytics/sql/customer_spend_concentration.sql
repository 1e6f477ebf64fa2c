WITH spenders AS (SELECT customer_id, sum(price)::DECIMAL(20, 2) AS money FROM purchases GROUP BY ALL HAVING money > 0),
ranked AS (
    SELECT customer_id, row_number() OVER ranking AS "position", money,
           (sum(money) OVER ranking)::DECIMAL(20, 2) AS cumulative_money, sum(money) OVER () AS total
    FROM spenders WINDOW ranking AS (ORDER BY money DESC, customer_id)
)
SELECT * EXCLUDE (total), cumulative_money::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN cumulative_money - money < 0.80 * total THEN 'A'
            WHEN cumulative_money - money < 0.95 * total THEN 'B' ELSE 'C' END AS spend_class
FROM ranked
