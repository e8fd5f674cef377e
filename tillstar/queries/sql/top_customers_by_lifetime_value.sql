WITH spend AS (
    SELECT customer_id, sum({{micros line_total}}) AS micros, count(DISTINCT order_id) AS total_orders
    FROM wh_orders
    GROUP BY ALL
)
SELECT customer_id, first_name, last_name, state, micros / 1e6 AS lifetime_value, total_orders,
    (micros + total_orders * 5000) // (total_orders * 10000) / 1e2 AS avg_order_value
FROM spend JOIN wh_customers USING (customer_id)
ORDER BY micros DESC NULLS LAST, customer_id
LIMIT 20
