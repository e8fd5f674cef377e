WITH gone AS (
    SELECT 'dim_customers' AS table_name, customer_id AS row_key
    FROM wh_customers ANTI JOIN (FROM raw_customers WHERE customer_id <> '') USING (customer_id)
    UNION ALL
    SELECT 'dim_products', product_id
    FROM wh_products ANTI JOIN (FROM raw_products WHERE product_id <> '') USING (product_id)
), sales AS (
    SELECT unnest(['dim_customers', 'dim_products']) AS table_name, unnest([customer_id, product_id]) AS row_key,
        order_id, line_total, date
    FROM wh_orders LEFT JOIN wh_dates USING (date_key)
)
SELECT table_name, row_key, {{load_time}} AS missing_since, count(order_id) AS order_count,
    sum(line_total) AS revenue, max(date) AS last_order_date
FROM gone LEFT JOIN sales USING (table_name, row_key)
GROUP BY table_name, row_key
