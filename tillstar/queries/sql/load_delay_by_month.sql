WITH delays AS (
    SELECT year, month, line_total, CAST(CAST(loaded_at AS DATE) - date AS INTEGER) AS days
    FROM wh_orders JOIN wh_dates USING (date_key)
)
SELECT year, month, count(*) AS order_count, count(*) FILTER (days > 1) AS late_orders,
    coalesce(sum(line_total) FILTER (days > 1), 0) AS late_revenue, quantile_disc(days, 0.5) AS median_days,
    quantile_disc(days, 0.99) AS p99_days, max(days) AS longest_days
FROM delays
GROUP BY year, month
