SELECT order_id, spelled, {{read_date spelled}} AS order_date
FROM (SELECT order_id, order_date AS spelled FROM raw_orders)
