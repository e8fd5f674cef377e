WITH gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS gap
    FROM (SELECT DISTINCT customer_id, date FROM wh_orders JOIN wh_dates USING (date_key))
)
SELECT customer_id, count(*) AS order_days, min(date) AS first_date, max(date) AS last_date,
    median(gap) AS median_gap, CAST(max(gap) AS INTEGER) AS longest_gap
FROM gaps
GROUP BY customer_id
