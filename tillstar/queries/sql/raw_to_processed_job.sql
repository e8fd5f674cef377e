WITH failure AS (SELECT arg_min(check_name, position) AS name FROM {{quality_suite}} WHERE NOT passed),
built AS (SELECT *, (SELECT name FROM failure) AS failed_check FROM {{table_row_counts}})
SELECT table_name, row_count AS built_rows, if(failed_check IS NULL, row_count, 0) AS published_rows,
    CASE WHEN failed_check IS NULL AND table_name = 'fact_orders'
        THEN (SELECT sum(line_total) FROM {{build_fact_orders}})
    END AS published_revenue,
    failed_check
FROM built
