-- The nine checks on the cleaned dimensions and the facts of a table of raw orders.
WITH c AS {{clean_customers}}, p AS {{clean_products}}, f AS {{facts_of @}},
results(position, check_name, row_count, violations) AS (
    SELECT 1, 'dim_customers_no_duplicates', count(*), count(*) - count(DISTINCT [customer_id]) FROM c
    UNION ALL SELECT 2, 'dim_products_no_duplicates', count(*), count(*) - count(DISTINCT [product_id]) FROM p
    UNION ALL SELECT 3, 'fact_orders_no_duplicates', count(*), count(*) - count(DISTINCT [order_id]) FROM f
    UNION ALL SELECT 4, 'fact_orders_quantity_nulls', count(*), count(*) - count(quantity) FROM f
    UNION ALL SELECT 5, 'fact_orders_date_key_nulls', count(*), count(*) - count(date_key) FROM f
    UNION ALL SELECT 6, 'fact_orders_to_dim_customers_referential_integrity', count(*),
        count(*) - count(c.customer_id) FROM f LEFT JOIN c ON f.customer_id = c.customer_id
    UNION ALL SELECT 7, 'fact_orders_to_dim_products_referential_integrity', count(*),
        count(*) - count(p.product_id) FROM f LEFT JOIN p ON f.product_id = p.product_id
    UNION ALL SELECT 8, 'fact_orders_quantity_range', count(*),
        count(*) FILTER (quantity NOT BETWEEN 1 AND 100) FROM f
    UNION ALL SELECT 9, 'fact_orders_line_total_range', count(*),
        count(*) FILTER (line_total NOT BETWEEN 0 AND 100000) FROM f
)
SELECT *, violations = 0 AS passed FROM results
