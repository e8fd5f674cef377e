SELECT order_id, customer_id, product_id, date_key, coalesce(units, 1) AS quantity,
    price AS unit_price_at_order, total AS line_total, units IS NULL AS quantity_was_imputed
FROM (
    SELECT * FROM {{order_rows @}}
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY quantity IS NULL, customer_id, product_id, quantity, order_date, unit_price_at_order
    ) = 1
)
