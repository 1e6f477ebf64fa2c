WITH sellers AS (
    SELECT report_period, product_type, craftsman_id, craftsman_name,
           count(*) AS count_order, sum(product_price)::DECIMAL(20, 2) AS money
    FROM counted_facts WHERE product_type IS NOT NULL AND product_price IS NOT NULL GROUP BY ALL
)
SELECT report_period, product_type,
       (row_number() OVER (market ORDER BY money DESC, count_order DESC, craftsman_id))::INTEGER AS "position",
       craftsman_id, craftsman_name, count_order, money,
       money::DOUBLE / nullif(sum(money) OVER market, 0)::DOUBLE AS share
FROM sellers
WINDOW market AS (PARTITION BY report_period, product_type)
QUALIFY "position" <= 10
