WITH edits AS (
    SELECT *, [customer_name, customer_address, customer_birthday::VARCHAR, customer_email] AS account
    FROM customer_feed WHERE customer_id IS NOT NULL
    QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY customer_id, changed_at)
),
starts AS (
    SELECT * FROM edits
    QUALIFY account IS DISTINCT FROM lag(account) OVER (PARTITION BY customer_id ORDER BY changed_at)
)
SELECT customer_id, (row_number() OVER history)::INTEGER AS version,
       customer_name, customer_address, customer_birthday, customer_email,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at)
