SELECT table_name, unnest(names) AS column_name, CAST(generate_subscripts(names, 1) AS INTEGER) AS position
FROM (VALUES
    ('raw_customers', ['customer_id', 'first_name', 'last_name', 'email', 'state', 'signup_date']),
    ('raw_products', ['product_id', 'product_name', 'category', 'unit_price']),
    ('raw_orders', ['order_id', 'customer_id', 'product_id', 'quantity', 'order_date', 'unit_price_at_order'])
) AS layouts(table_name, names)
