SELECT * REPLACE (CAST(date_key AS BIGINT) AS date_key) FROM {{build_fact_orders}} WHERE {{order_fits}}
