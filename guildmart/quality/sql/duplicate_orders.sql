SELECT *, count(*) OVER same_key AS duplicate_count
FROM craft_products_orders
WINDOW same_key AS (PARTITION BY craftsman_id, product_id, order_id, customer_id)
QUALIFY duplicate_count > 1
