WITH raw_rows AS (
    SELECT table_name, list_transform(cells, lambda cell: nullif(cell, '')) AS cells
    FROM (
        SELECT 'raw_customers' AS table_name, [*COLUMNS(*)] AS cells FROM raw_customers
        UNION ALL SELECT 'raw_products', [*COLUMNS(*)] FROM raw_products
        UNION ALL SELECT 'raw_orders', [*COLUMNS(*)] FROM raw_orders
    )
), per_column AS (
    SELECT table_name, cells[1] AS row_key, column_name, position, count(*) AS copies,
        count(DISTINCT cells) AS versions, count(DISTINCT [cells[position]]) AS spellings
    FROM raw_rows JOIN {{raw_columns}} USING (table_name)
    WHERE cells[1] IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, row_key, copies, versions, string_agg(column_name, ',' ORDER BY position) AS differing_columns
FROM per_column
WHERE spellings > 1
GROUP BY ALL
