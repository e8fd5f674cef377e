WITH ranges(table_name, measure, low, high) AS (VALUES
    ('raw_orders', 'quantity', 1, 100), ('raw_orders', 'line_total', 0, 100000),
    ('order_feed', 'quantity', 1, 100), ('order_feed', 'line_total', 0, 100000)
), measured AS (
    SELECT table_name, unnest(['quantity', 'line_total']) AS measure, unnest([units, units * price]) AS value,
        true AS is_row
    FROM (
        SELECT 'raw_orders' AS table_name, units, price FROM {{order_rows raw_orders}}
        UNION ALL SELECT 'order_feed', units, price FROM {{order_rows order_feed}}
    )
)
SELECT table_name, measure, count(is_row) - count(value) AS unchecked, count(*) FILTER (value < low) AS below,
    count(*) FILTER (value BETWEEN low AND high) AS inside, count(*) FILTER (value > high) AS above,
    min(value) AS min_value, max(value) AS max_value, below + above = 0 AS passed
FROM ranges LEFT JOIN measured USING (table_name, measure)
GROUP BY table_name, measure
