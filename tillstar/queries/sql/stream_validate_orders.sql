SELECT feed_id, order_id, status, if(status = 'accepted', total, NULL) AS line_total
FROM (
    SELECT *,
        CASE
            WHEN order_id IS NULL THEN 'missing_id'
            WHEN day IS NULL THEN 'bad_date'
            WHEN malformed THEN 'bad_number'
            WHEN (customer_id IN (SELECT customer_id FROM wh_customers)) IS NOT TRUE THEN 'unknown_customer'
            WHEN (product_id IN (SELECT product_id FROM wh_products)) IS NOT TRUE THEN 'unknown_product'
            WHEN units NOT BETWEEN 1 AND 100 THEN 'quantity_range'
            WHEN total NOT BETWEEN 0 AND 100000 THEN 'line_total_range'
            ELSE 'accepted'
        END AS status
    FROM {{order_rows order_feed}}
)
