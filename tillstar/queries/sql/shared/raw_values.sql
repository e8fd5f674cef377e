-- Every cell of the raw tables. A column of an empty table has one row in which is_cell is null.
SELECT table_name, column_name, position, is_cell, nullif(cells[position], '') AS value
FROM {{raw_columns}}
LEFT JOIN (
    SELECT 'raw_customers' AS table_name, [*COLUMNS(*)] AS cells, true AS is_cell FROM raw_customers
    UNION ALL SELECT 'raw_products', [*COLUMNS(*)], true FROM raw_products
    UNION ALL SELECT 'raw_orders', [*COLUMNS(*)], true FROM raw_orders
) USING (table_name)
