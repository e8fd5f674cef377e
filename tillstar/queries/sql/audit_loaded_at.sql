SELECT 'dim_customers' AS table_name, loaded_at, count(*) AS row_count,
    count(DISTINCT customer_id) AS distinct_keys, CAST(NULL AS DOUBLE) AS revenue
FROM {{merge_dim_customers}} GROUP BY loaded_at
UNION ALL
SELECT 'dim_products', loaded_at, count(*), count(DISTINCT product_id), NULL
FROM {{merge_dim_products}} GROUP BY loaded_at
UNION ALL
SELECT 'fact_orders', loaded_at, count(*), count(DISTINCT order_id), sum(line_total)
FROM {{merge_fact_orders}} GROUP BY loaded_at
