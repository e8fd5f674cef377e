WITH links(child_table, parent_table) AS (VALUES
    ('raw_orders', 'raw_customers'), ('raw_orders', 'raw_products'),
    ('order_feed', 'wh_customers'), ('order_feed', 'wh_products'),
    ('wh_orders', 'wh_customers'), ('wh_orders', 'wh_products'), ('wh_orders', 'wh_dates')
), children(child_table, parent_table, id) AS (
    SELECT 'raw_orders', unnest(['raw_customers', 'raw_products']), unnest([customer_id, product_id])
    FROM raw_orders
    UNION ALL
    SELECT 'order_feed', unnest(['wh_customers', 'wh_products']), unnest([customer_id, product_id])
    FROM order_feed
    UNION ALL
    SELECT 'wh_orders', unnest(['wh_customers', 'wh_products', 'wh_dates']),
        unnest([customer_id, product_id, CAST(date_key AS VARCHAR)])
    FROM wh_orders
), parents(parent_table, id) AS (
    SELECT 'raw_customers', customer_id FROM raw_customers
    UNION SELECT 'raw_products', product_id FROM raw_products
    UNION SELECT 'wh_customers', customer_id FROM wh_customers
    UNION SELECT 'wh_products', product_id FROM wh_products
    UNION SELECT 'wh_dates', CAST(date_key AS VARCHAR) FROM wh_dates
), matched AS (
    SELECT c.child_table, c.parent_table, nullif(c.id, '') AS id, p.id IS NULL AS is_orphan
    FROM children c LEFT JOIN parents p ON p.parent_table = c.parent_table AND p.id = nullif(c.id, '')
)
SELECT child_table, parent_table, count(is_orphan) AS child_rows, count(*) FILTER (is_orphan) AS orphan_rows,
    count(*) FILTER (is_orphan AND id IS NULL) AS null_rows,
    count(DISTINCT id) FILTER (is_orphan) AS orphan_keys, orphan_rows = 0 AS passed
FROM links LEFT JOIN matched USING (child_table, parent_table)
GROUP BY child_table, parent_table
