WITH buyers AS (
    SELECT customer_id, CAST(DATE '2025-01-01' - max(date) AS INTEGER) AS recency_days, count(*) AS order_count,
        coalesce(sum({{micros line_total}}), 0) / 1e6 AS spend
    FROM wh_orders JOIN wh_dates USING (date_key)
    WHERE date < DATE '2025-01-01'
    GROUP BY customer_id
)
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM buyers
