WITH spans AS (
    SELECT order_created_date AS opened_on, order_completion_date AS completed_on, price
    FROM priced_facts
    WHERE opened_on IS NOT NULL
      AND if(completed_on IS NULL, order_status IN ('created', 'in progress', 'delivery'), completed_on >= opened_on)
),
calendar AS (
    SELECT unnest(generate_series(min(opened_on), max(greatest(opened_on, completed_on)), INTERVAL 1 DAY))::DATE
               AS calendar_day
    FROM spans
)
SELECT calendar_day, count(*) FILTER (opened_on = calendar_day) AS opened,
       count(*) FILTER (completed_on = calendar_day) AS completed,
       count(opened_on) FILTER (completed_on IS DISTINCT FROM calendar_day) AS open_orders,
       coalesce(sum(price) FILTER (completed_on IS DISTINCT FROM calendar_day), 0)::DECIMAL(20, 2) AS open_money
FROM calendar
LEFT JOIN spans ON calendar_day BETWEEN opened_on AND coalesce(completed_on, 'infinity')
GROUP BY calendar_day
