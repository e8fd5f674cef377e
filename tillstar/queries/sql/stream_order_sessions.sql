WITH timely AS (
    SELECT customer_id, order_id, sent_at,
        sent_at > lag(sent_at) OVER (PARTITION BY customer_id ORDER BY sent_at) + INTERVAL 30 MINUTE AS opens
    FROM order_feed
    WHERE customer_id <> '' AND order_id <> '' AND received_at <= sent_at + INTERVAL 24 HOUR
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY sent_at) AS visit FROM timely
)
SELECT customer_id, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS messages,
    count(DISTINCT order_id) AS order_count
FROM numbered
GROUP BY customer_id, visit
