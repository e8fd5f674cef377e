WITH wh_orders AS {{build_fact_orders}}, wh_dates AS {{build_dim_date}},
wh_customers AS {{clean_customers}}, wh_products AS {{clean_products}}
SELECT * FROM {{wide_order_export}}
