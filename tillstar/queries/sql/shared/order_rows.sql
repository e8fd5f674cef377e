-- Every row of a table with the raw order columns, with what can be read from it.
WITH blanked AS (
    SELECT * REPLACE (
        nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
        nullif(product_id, '') AS product_id, nullif(quantity, '') AS quantity,
        nullif(order_date, '') AS order_date, nullif(unit_price_at_order, '') AS unit_price_at_order
    )
    FROM @
), parsed AS (
    SELECT *, {{read_date order_date}} AS day, TRY_CAST({{read_whole quantity}} AS INTEGER) AS units,
        {{read_decimal unit_price_at_order}} AS price
    FROM blanked
)
SELECT *, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, coalesce(units, 1) * price AS total,
    (quantity IS NOT NULL AND units IS NULL) OR (unit_price_at_order IS NOT NULL AND price IS NULL) AS malformed,
    day IS NOT NULL AND NOT malformed AS usable
FROM parsed
