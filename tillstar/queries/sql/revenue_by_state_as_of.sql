WITH orders AS (
    SELECT order_id, customer_id, total, min(sent_at) OVER (PARTITION BY order_id) AS placed_at
    FROM {{order_rows order_feed}}
    WHERE usable AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, feed_id DESC) = 1
), messages AS (
    SELECT * FROM {{customer_rows customer_feed}}
    QUALIFY row_number() OVER (PARTITION BY customer_id, sent_at ORDER BY feed_id DESC) = 1
), placed AS (
    SELECT o.customer_id, o.total, if(m.feed_id IS NULL, w.state, m.state) AS state,
        m.feed_id IS NOT NULL OR w.customer_id IS NOT NULL AS is_known
    FROM orders o
    ASOF LEFT JOIN messages m ON m.customer_id = o.customer_id AND m.sent_at <= o.placed_at
    LEFT JOIN wh_customers w ON w.customer_id = o.customer_id
)
SELECT state, count(*) AS order_count, count(DISTINCT customer_id) AS buyers, sum(total) AS revenue
FROM placed
WHERE is_known
GROUP BY state
