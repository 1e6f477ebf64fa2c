SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, craftsman_id))::INTEGER AS "position",
       craftsman_id, craftsman_name, count(*) AS count_craftsman,
       coalesce(sum(product_price), 0)::DECIMAL(20, 2) AS money,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS share
FROM counted_facts
GROUP BY customer_id, craftsman_id, craftsman_name
QUALIFY "position" <= 3
