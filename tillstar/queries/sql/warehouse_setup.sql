WITH counted(table_name, names, counts) AS (
    SELECT 'dim_customers',
        ['customer_id', 'first_name', 'last_name', 'email', 'state', 'signup_date', 'has_valid_email', 'loaded_at'],
        [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM wh_customers)
    UNION ALL
    SELECT 'dim_products', ['product_id', 'product_name', 'category', 'unit_price', 'loaded_at'], [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM wh_products)
    UNION ALL
    SELECT 'dim_date', ['date_key', 'date', 'year', 'month', 'day', 'quarter', 'day_of_week'], [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM wh_dates)
    UNION ALL
    SELECT 'fact_orders',
        ['order_id', 'customer_id', 'product_id', 'date_key', 'quantity', 'unit_price_at_order', 'line_total',
            'quantity_was_imputed', 'loaded_at'],
        [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM wh_orders)
), listed AS (
    SELECT table_name, unnest(names) AS column_name, CAST(generate_subscripts(names, 1) AS INTEGER) AS position,
        unnest(counts) AS filled_rows
    FROM counted
)
SELECT table_name, column_name, position, position = 1 AS is_key,
    CASE
        WHEN column_name IN ('customer_id', 'product_id', 'order_id') THEN 20
        WHEN column_name IN ('first_name', 'last_name', 'category') THEN 100
        WHEN column_name IN ('email', 'product_name') THEN 255
        WHEN column_name = 'state' THEN 2
        WHEN column_name = 'day_of_week' THEN 10
    END AS max_length,
    CASE table_name || '.' || column_name
        WHEN 'fact_orders.customer_id' THEN 'dim_customers'
        WHEN 'fact_orders.product_id' THEN 'dim_products'
        WHEN 'fact_orders.date_key' THEN 'dim_date'
    END AS refers_to,
    filled_rows
FROM listed
