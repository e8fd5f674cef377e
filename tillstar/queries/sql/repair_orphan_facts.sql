SELECT table_name, missing_id, count(*) AS fact_rows, sum(line_total) AS revenue,
    min(loaded_at) AS first_loaded_at
FROM (
    SELECT 'dim_customers' AS table_name, customer_id AS missing_id, line_total, loaded_at
    FROM wh_orders ANTI JOIN wh_customers USING (customer_id)
    UNION ALL
    SELECT 'dim_products', product_id, line_total, loaded_at
    FROM wh_orders ANTI JOIN wh_products USING (product_id)
)
GROUP BY ALL
