WITH newest AS (
    SELECT product_id, day, total
    FROM {{order_rows order_feed}}
    WHERE usable AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, feed_id DESC) = 1
)
SELECT day AS order_date, category, count(*) AS order_count, sum({{micros total}}) / 1e6 AS revenue
FROM newest JOIN wh_products USING (product_id)
GROUP BY day, category
