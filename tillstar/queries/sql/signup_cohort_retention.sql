WITH members AS (
    SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM wh_customers
    WHERE signup_date IS NOT NULL
), months AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, date) AS INTEGER) AS month_offset, cohort_size,
        count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
        coalesce(sum(line_total), 0) AS revenue
    FROM wh_orders JOIN wh_dates USING (date_key) JOIN members USING (customer_id)
    WHERE date >= cohort_month
    GROUP BY 1, 2, 3
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size AS cumulative_value
FROM months
