SELECT o.feed_id, o.customer_id, m.feed_id AS customer_feed_id, nullif(m.state, '') AS state,
    o.received_at < m.received_at AS order_came_first
FROM order_feed o
LEFT JOIN customer_feed m ON m.customer_id = o.customer_id
    AND m.received_at BETWEEN o.received_at - INTERVAL 24 HOUR AND o.received_at + INTERVAL 24 HOUR
WHERE o.customer_id <> '' AND o.customer_id NOT IN (SELECT customer_id FROM wh_customers)
QUALIFY row_number() OVER (PARTITION BY o.feed_id ORDER BY m.received_at, m.feed_id) = 1
