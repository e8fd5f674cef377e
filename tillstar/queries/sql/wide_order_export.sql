SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.line_total, o.quantity_was_imputed,
    d.date AS order_date, d.year, d.month, d.day_of_week, c.state, p.product_name, p.category,
    p.unit_price AS list_price,
    d.date_key IS NOT NULL AND c.customer_id IS NOT NULL AND p.product_id IS NOT NULL AS complete
FROM wh_orders o
LEFT JOIN wh_dates d ON d.date_key = o.date_key
LEFT JOIN wh_customers c ON c.customer_id = o.customer_id
LEFT JOIN wh_products p ON p.product_id = o.product_id
