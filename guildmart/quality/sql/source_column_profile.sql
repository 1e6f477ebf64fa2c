WITH figures AS (
    SELECT 'craft_products_orders' AS source_table, count(*) AS row_count, {
        'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*)),
        'smallest': min(COLUMNS(*))::VARCHAR, 'largest': max(COLUMNS(*))::VARCHAR,
        'is_text': typeof(min(COLUMNS(*))) = 'VARCHAR', 'longest': max(length(COLUMNS(*)::VARCHAR)),
        'blank': count(if(trim(COLUMNS(*)::VARCHAR, ' ') = '', 1, NULL))} AS '\0'
    FROM craft_products_orders
    UNION ALL BY NAME
    SELECT 'customers' AS source_table, count(*) AS row_count, {
        'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*)),
        'smallest': min(COLUMNS(*))::VARCHAR, 'largest': max(COLUMNS(*))::VARCHAR,
        'is_text': typeof(min(COLUMNS(*))) = 'VARCHAR', 'longest': max(length(COLUMNS(*)::VARCHAR)),
        'blank': count(if(trim(COLUMNS(*)::VARCHAR, ' ') = '', 1, NULL))} AS '\0'
    FROM customers
)
SELECT source_table, column_name, row_count, row_count - c.filled AS null_count, c.different AS distinct_count,
       c.smallest AS min_value, c.largest AS max_value,
       if(c.is_text, c.blank, NULL) AS blank_count, if(c.is_text, c.longest, NULL)::INTEGER AS max_length
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (source_table, row_count)) INTO NAME column_name VALUE c)
