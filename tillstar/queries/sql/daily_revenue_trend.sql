WITH sales AS (
    SELECT category, date, line_total
    FROM wh_orders JOIN wh_dates USING (date_key) JOIN wh_products USING (product_id)
), days AS (
    SELECT category,
        CAST(unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM sales)) AS DATE) AS order_date
    FROM (SELECT DISTINCT category FROM sales)
), daily AS (
    SELECT d.category, d.order_date, coalesce(sum(s.line_total), 0) AS revenue
    FROM days d LEFT JOIN sales s ON s.category IS NOT DISTINCT FROM d.category AND s.date = d.order_date
    GROUP BY ALL
)
SELECT *,
    avg(revenue) OVER (PARTITION BY category ORDER BY order_date ROWS 6 PRECEDING) AS average_7d,
    sum(revenue) OVER (PARTITION BY category, year(order_date) ORDER BY order_date) AS year_to_date,
    lag(revenue, 364) OVER (PARTITION BY category ORDER BY order_date) AS revenue_52w_ago
FROM daily
