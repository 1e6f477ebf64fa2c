SELECT * FROM (
    SELECT unnest([
               if(coalesce(order_status, '') NOT IN ('created', 'in progress', 'delivery', 'done'),
                  'unlisted_status', NULL),
               if(order_status = 'done' AND order_completion_date IS NULL, 'done_without_completion', NULL),
               if(order_status IS DISTINCT FROM 'done' AND order_completion_date IS NOT NULL,
                  'completion_without_done', NULL),
               if(order_completion_date < order_created_date, 'completed_before_created', NULL),
               if(coalesce(product_price, 0) <= 0, 'bad_price', NULL)]) AS rule,
           order_id, product_id, customer_id, order_created_date, order_completion_date, order_status, product_price
    FROM craft_products_orders
)
WHERE rule IS NOT NULL
