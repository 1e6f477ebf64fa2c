WITH winners AS (
    SELECT * FROM customer_feed
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_name, customer_email ORDER BY changed_at DESC, feed_seq DESC) = 1
)
SELECT d.customer_id AS prior_id, customer_name,
       if(feed_seq IS NULL, d.customer_address, w.customer_address) AS customer_address,
       if(feed_seq IS NULL, d.customer_birthday, w.customer_birthday) AS customer_birthday,
       customer_email,
       CASE WHEN d.customer_id IS NULL THEN 'inserted'
            WHEN feed_seq IS NULL THEN 'untouched'
            WHEN d.customer_address IS DISTINCT FROM w.customer_address
              OR d.customer_birthday IS DISTINCT FROM w.customer_birthday THEN 'updated'
            ELSE 'unchanged' END AS action
FROM d_customer AS d FULL JOIN winners AS w USING (customer_name, customer_email)
