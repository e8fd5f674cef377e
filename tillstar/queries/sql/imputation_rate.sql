SELECT *, (imputed_rows * 20000 + total_rows) // nullif(total_rows * 2, 0) / 1e2 AS imputed_pct
FROM (
    SELECT count(*) AS total_rows, CAST(sum(CAST(quantity_was_imputed AS INTEGER)) AS BIGINT) AS imputed_rows
    FROM wh_orders
)
