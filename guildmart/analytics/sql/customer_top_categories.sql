WITH leaders AS (
    SELECT customer_id, product_type, count(*) AS count_product,
           count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS share
    FROM counted_facts WHERE product_type IS NOT NULL GROUP BY customer_id, product_type
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY customer_id)
)
SELECT customer_id, product_type, count_product, count(*) OVER (PARTITION BY customer_id) AS tied_categories, share,
       row_number() OVER (PARTITION BY customer_id ORDER BY product_type) = 1 AS in_mart
FROM leaders
