SELECT * FROM (SELECT nullif(COLUMNS(*), '') FROM raw_orders)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY customer_id, product_id, quantity, order_date, unit_price_at_order
) = 1
