SELECT * FROM {{table_row_counts}}
