SELECT * FROM craft_products_orders JOIN customers USING (customer_id)
