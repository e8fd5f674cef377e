WITH counts(position, table_name, loadable, before, final_rows) AS (
    SELECT 1, 'dim_customers', (SELECT count(*) FROM {{loadable_customers}}),
        (SELECT count(*) FROM wh_customers), (SELECT count(*) FROM {{merge_dim_customers}})
    UNION ALL SELECT 2, 'dim_products', (SELECT count(*) FROM {{loadable_products}}),
        (SELECT count(*) FROM wh_products), (SELECT count(*) FROM {{merge_dim_products}})
    UNION ALL SELECT 3, 'dim_date', (SELECT count(*) FROM {{build_dim_date}}),
        (SELECT count(*) FROM wh_dates), (SELECT count(*) FROM {{merge_dim_date}})
    UNION ALL SELECT 4, 'fact_orders', (SELECT count(*) FROM {{loadable_facts}}),
        (SELECT count(*) FROM wh_orders), (SELECT count(*) FROM {{merge_fact_orders}})
)
SELECT position, table_name, row_count AS staged, row_count - loadable AS refused,
    final_rows - before AS inserted, if(table_name = 'dim_date', 0, loadable - inserted) AS updated,
    inserted + updated AS rows_affected, final_rows
FROM counts JOIN {{table_row_counts}} USING (table_name)
