SELECT DISTINCT CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key, order_date AS date,
    CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
    CAST(day(order_date) AS INTEGER) AS day, CAST(quarter(order_date) AS INTEGER) AS quarter,
    dayname(order_date) AS day_of_week
FROM {{clean_orders}}
