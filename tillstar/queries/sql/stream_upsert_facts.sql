WITH newest AS (
    SELECT *, min(received_at) OVER (PARTITION BY order_id) AS first_received
    FROM {{order_rows order_feed}}
    WHERE usable AND {{order_fits}}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, feed_id DESC) = 1
)
SELECT order_id, m.customer_id, m.product_id, CAST(m.date_key AS BIGINT) AS date_key,
    coalesce(units, 1) AS quantity, price AS unit_price_at_order, total AS line_total,
    units IS NULL AS quantity_was_imputed, coalesce(stored.loaded_at, first_received) AS loaded_at
FROM newest m LEFT JOIN wh_orders stored USING (order_id)
UNION ALL SELECT * FROM wh_orders ANTI JOIN newest USING (order_id)
