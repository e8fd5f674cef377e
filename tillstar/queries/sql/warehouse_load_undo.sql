WITH original(table_name, row_key, loaded_at, line_total) AS (
    SELECT 'fact_orders', order_id, loaded_at, line_total FROM wh_orders
    UNION ALL SELECT 'dim_customers', customer_id, loaded_at, NULL FROM wh_customers
    UNION ALL SELECT 'dim_products', product_id, loaded_at, NULL FROM wh_products
    UNION ALL SELECT 'dim_date', CAST(date_key AS VARCHAR), NULL, NULL FROM wh_dates
)
SELECT 'loaded' AS state, * FROM {{warehouse_load_restart}}
UNION ALL
SELECT 'undone', table_name, loaded_at, count(*), count(DISTINCT row_key), sum(line_total)
FROM original
GROUP BY table_name, loaded_at
