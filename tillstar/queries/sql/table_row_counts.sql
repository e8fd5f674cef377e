SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM {{clean_customers}}
UNION ALL SELECT 'dim_products', count(*) FROM {{clean_products}}
UNION ALL SELECT 'dim_date', count(*) FROM {{build_dim_date}}
UNION ALL SELECT 'fact_orders', count(*) FROM {{build_fact_orders}}
