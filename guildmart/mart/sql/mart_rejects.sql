WITH gaps AS (
    SELECT customer_id, report_period, count_order,
           COLUMNS(* EXCLUDE (customer_id, report_period, count_order, median_time_order_completed)) IS NULL AS '\0'
    FROM customer_report
)
SELECT customer_id, report_period, column_name, count_order
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (customer_id, report_period, count_order)) INTO NAME column_name VALUE missing)
WHERE missing
