SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (day IS NULL) AS undated, count(*) FILTER (malformed) AS malformed,
    count(*) FILTER (quantity IS NULL) AS missing_quantity
FROM {{order_rows order_feed}}
GROUP BY hour_start
