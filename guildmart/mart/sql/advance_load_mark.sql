SELECT mark AS old_mark, coalesce(max(load_dttm), mark) AS new_mark, count(id) > 0 AS advanced,
       count(*) FILTER (entity = 'order') AS new_facts, count(*) FILTER (entity = 'craftsman') AS new_craftsmen,
       count(*) FILTER (entity = 'product') AS new_products, count(*) FILTER (entity = 'customer') AS new_customers,
       entries + least(count(id), 1) AS log_rows
FROM logged LEFT JOIN warehouse_stamps ON load_dttm > mark
GROUP BY mark, entries
