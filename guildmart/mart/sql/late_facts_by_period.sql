WITH cells AS (
    SELECT report_period, date_diff('month', month, date_trunc('month', load_dttm))::INTEGER AS months_late,
           count(*) AS facts, sum(price)::DECIMAL(20, 2) AS money
    FROM priced_facts WHERE order_created_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(facts) OVER (PARTITION BY report_period ORDER BY months_late)
          / sum(facts) OVER (PARTITION BY report_period) AS settled_share
FROM cells
