SELECT order_id, min(order_id) OVER same AS original_order_id, customer_id, line_total,
    count(*) OVER same AS group_size
FROM wh_orders
WINDOW same AS (PARTITION BY customer_id, product_id, date_key, quantity, unit_price_at_order)
QUALIFY order_id <> original_order_id
