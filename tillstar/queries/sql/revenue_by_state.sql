WITH states AS (
    SELECT state, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
        sum({{micros line_total}}) AS micros
    FROM wh_orders JOIN wh_customers USING (customer_id)
    GROUP BY ALL
)
SELECT state, order_count, micros / 1e6 AS revenue,
    (micros + buyers * 5000) // (buyers * 10000) / 1e2 AS revenue_per_customer
FROM states
ORDER BY micros DESC NULLS LAST
