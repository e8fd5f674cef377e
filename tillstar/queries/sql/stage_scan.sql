SELECT * FROM {{build_fact_orders}}
