WITH days AS (
    SELECT product_id, order_created_date AS day,
           first(product_price ORDER BY order_id DESC NULLS LAST, product_price DESC) AS price
    FROM craft_products_orders
    WHERE product_id IS NOT NULL AND order_created_date IS NOT NULL AND product_price IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS run
    FROM days
)
SELECT product_id, min(day) AS first_date, max(day) AS last_date, price AS product_price,
       lag(price) OVER (PARTITION BY product_id ORDER BY min(day)) AS previous_price, count(*) AS order_days
FROM runs
GROUP BY product_id, price, run
