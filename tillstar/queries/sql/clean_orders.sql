SELECT order_id, customer_id, product_id, quantity,
    make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) AS order_date,
    unit_price_at_order, quantity_was_imputed, line_total
FROM {{build_fact_orders}}
