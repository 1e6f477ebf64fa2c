WITH wanted AS (
    SELECT customer_id AS source_id, customer_birthday,
           lower(trim(customer_name, ' ')) AS name, lower(trim(customer_email, ' ')) AS email
    FROM customers ANTI JOIN d_customer USING (customer_name, customer_email)
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND customer_email IS NOT NULL
),
known AS (
    SELECT customer_id AS warehouse_id, customer_birthday,
           lower(trim(customer_name, ' ')) AS other_name, lower(trim(customer_email, ' ')) AS email
    FROM d_customer
),
-- DuckDB's levenshtein counts bytes, so each pair's letters are first mapped to single bytes.
same_birthday AS (
    SELECT source_id, warehouse_id, name, other_name,
           array_to_string(list_distinct(string_split(name || other_name, '')), '') AS letters,
           (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) AS codes(code)) AS bytes
    FROM wanted JOIN known USING (customer_birthday)
),
pairs AS (
    SELECT source_id, warehouse_id, 'email' AS rule FROM wanted JOIN known USING (email) WHERE email <> ''
    UNION ALL
    SELECT source_id, warehouse_id, 'person' FROM same_birthday
    WHERE levenshtein(translate(name, letters, bytes), translate(other_name, letters, bytes)) <= 2
)
SELECT source_id, warehouse_id, bool_or(rule = 'email') AS same_email, bool_or(rule = 'person') AS similar_person
FROM pairs
GROUP BY ALL
