WITH compared(table_name, row_key, is_new, names, differs, now_null) AS (
    SELECT 'dim_customers', s.customer_id, t.customer_id IS NULL,
        ['first_name', 'last_name', 'email', 'state', 'signup_date', 'has_valid_email'],
        [s.first_name IS DISTINCT FROM t.first_name, s.last_name IS DISTINCT FROM t.last_name,
            s.email IS DISTINCT FROM t.email, s.state IS DISTINCT FROM t.state,
            s.signup_date IS DISTINCT FROM t.signup_date, s.has_valid_email IS DISTINCT FROM t.has_valid_email],
        [s.first_name IS NULL, s.last_name IS NULL, s.email IS NULL, s.state IS NULL, s.signup_date IS NULL, false]
    FROM {{loadable_customers}} s LEFT JOIN wh_customers t ON s.customer_id = t.customer_id
    UNION ALL
    SELECT 'dim_products', s.product_id, t.product_id IS NULL,
        ['product_name', 'category', 'unit_price'],
        [s.product_name IS DISTINCT FROM t.product_name, s.category IS DISTINCT FROM t.category,
            s.unit_price IS DISTINCT FROM t.unit_price],
        [s.product_name IS NULL, s.category IS NULL, s.unit_price IS NULL]
    FROM {{loadable_products}} s LEFT JOIN wh_products t ON s.product_id = t.product_id
    UNION ALL
    SELECT 'fact_orders', s.order_id, t.order_id IS NULL,
        ['customer_id', 'product_id', 'date_key', 'quantity', 'unit_price_at_order', 'line_total',
            'quantity_was_imputed'],
        [s.customer_id IS DISTINCT FROM t.customer_id, s.product_id IS DISTINCT FROM t.product_id,
            s.date_key IS DISTINCT FROM t.date_key, s.quantity IS DISTINCT FROM t.quantity,
            s.unit_price_at_order IS DISTINCT FROM t.unit_price_at_order,
            s.line_total IS DISTINCT FROM t.line_total,
            s.quantity_was_imputed IS DISTINCT FROM t.quantity_was_imputed],
        [s.customer_id IS NULL, s.product_id IS NULL, false, false, s.unit_price_at_order IS NULL,
            s.line_total IS NULL, false]
    FROM {{loadable_facts}} s LEFT JOIN wh_orders t ON s.order_id = t.order_id
)
SELECT table_name, row_key, if(is_new, 'insert', 'update') AS change_type,
    CASE WHEN NOT is_new THEN array_to_string(list_filter(names, lambda name, i: differs[i]), ',') END
        AS changed_columns,
    CASE WHEN NOT is_new
        THEN coalesce(array_to_string(list_filter(names, lambda name, i: differs[i] AND now_null[i]), ','), '')
    END AS nulled_columns
FROM compared
WHERE is_new OR list_contains(differs, true)
