WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, usable
        ORDER BY quantity IS NULL, customer_id, product_id, quantity, order_date, unit_price_at_order
    ) AS copy
    FROM {{order_rows raw_orders}}
)
SELECT order_id, customer_id, product_id, quantity, order_date, unit_price_at_order,
    CASE
        WHEN order_date IS NULL THEN 'missing_date'
        WHEN day IS NULL THEN 'bad_date'
        WHEN quantity IS NOT NULL AND units IS NULL THEN 'bad_quantity'
        WHEN malformed THEN 'bad_price'
        ELSE 'duplicate'
    END AS reason
FROM numbered
WHERE NOT usable OR copy > 1
