WITH figures AS (
    SELECT count(DISTINCT customer_id) FILTER (changed) AS changed_customers,
           count(DISTINCT (customer_id, report_period)) AS report_rows, count(*) AS report_orders,
           (SELECT max(load_dttm) FROM warehouse_stamps) AS newest
    FROM flagged_facts
)
SELECT run_no,
       if(run_no = 3, greatest(mark, newest), mark) AS mark_before,
       if(run_no > 1, greatest(mark, newest), mark) AS mark_after,
       entries + if(run_no > 1 AND newest > mark, 1, 0) AS log_rows,
       if(run_no < 3, changed_customers, 0) AS customers_refreshed,
       report_rows, report_orders
FROM (VALUES (1), (2), (3)) AS runs(run_no), logged, figures
