SELECT order_id, coalesce(units, 1) AS quantity, price AS unit_price_at_order, total AS line_total
FROM {{order_rows raw_orders}}
WHERE usable
