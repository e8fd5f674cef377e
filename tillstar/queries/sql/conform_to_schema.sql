WITH cells(table_name, row_key, column_name, value, max_length, is_key) AS (
    SELECT 'dim_customers', customer_id, unnest(['customer_id', 'first_name', 'last_name', 'email', 'state']),
        unnest([customer_id, first_name, last_name, email, state]), unnest([20, 100, 100, 255, 2]), unnest([true])
    FROM {{clean_customers}}
    UNION ALL
    SELECT 'dim_products', product_id, unnest(['product_id', 'product_name', 'category']),
        unnest([product_id, product_name, category]), unnest([20, 255, 100]), unnest([true])
    FROM {{clean_products}}
    UNION ALL
    SELECT 'fact_orders', order_id, unnest(['order_id', 'customer_id', 'product_id']),
        unnest([order_id, customer_id, product_id]), unnest([20, 20, 20]), unnest([true])
    FROM {{build_fact_orders}}
)
SELECT table_name, row_key, column_name, if(value IS NULL, 'null_key', 'too_long') AS problem,
    CAST(length(value) AS INTEGER) AS value_length
FROM cells
WHERE (is_key AND value IS NULL) OR length(value) > max_length
