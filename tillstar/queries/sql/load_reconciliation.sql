WITH altered AS (
    SELECT table_name, count(*) AS row_count FROM {{load_change_set}} WHERE change_type = 'update' GROUP BY ALL
), states AS (
    SELECT 'before' AS state, table_name, staged, refused, inserted AS missing, coalesce(row_count, 0) AS different
    FROM {{warehouse_load_job}} LEFT JOIN altered USING (table_name)
    UNION ALL
    SELECT 'after', table_name, staged, refused, 0, 0 FROM {{warehouse_load_job}}
)
SELECT *, staged - refused - missing - different AS matching, missing + different = 0 AS reconciled FROM states
