SELECT * FROM (SELECT * REPLACE ({{read_date order_date}} AS order_date) FROM raw_orders)
WHERE order_date IS NOT NULL
