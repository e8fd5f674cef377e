SELECT order_id, coalesce(units, 1) AS quantity, units IS NULL AS quantity_was_imputed
FROM {{order_rows raw_orders}}
WHERE usable
