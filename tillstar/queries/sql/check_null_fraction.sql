SELECT table_name, column_name, count(is_cell) AS row_count, count(is_cell) - count(value) AS null_rows,
    if(row_count = 0, 0, null_rows / row_count) AS null_fraction,
    if(column_name IN ('email', 'quantity'), 5e-2, 0) AS allowed_fraction,
    null_fraction <= allowed_fraction AS passed
FROM {{raw_values}}
GROUP BY table_name, column_name
