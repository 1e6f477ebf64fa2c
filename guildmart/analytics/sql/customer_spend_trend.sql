WITH months AS (
    SELECT customer_id, report_period, month, count(*) AS count_order, sum(price)::DECIMAL(20, 2) AS money
    FROM purchases GROUP BY ALL
),
pairs AS (
    SELECT now.*, past.money AS past_money, date_diff('month', past.month, now.month) AS distance
    FROM months AS now JOIN months AS past ON past.customer_id = now.customer_id AND past.month <= now.month
)
SELECT customer_id, report_period, count_order, money,
       (money - coalesce(sum(past_money) FILTER (distance = 1), 0))::DECIMAL(20, 2) AS money_change,
       (sum(past_money) FILTER (distance <= 2))::DECIMAL(20, 2) AS money_3_months,
       sum(past_money)::DECIMAL(20, 2) AS money_to_date,
       (min(distance) FILTER (distance > 0))::INTEGER AS months_since_previous
FROM pairs
GROUP BY customer_id, report_period, count_order, money
