SELECT DISTINCT sent_at, order_id, customer_id, product_id, quantity, order_date, unit_price_at_order
FROM {{order_rows order_feed}}
