SELECT column_name, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM raw_orders) AS total_rows
FROM (
    SELECT unnest(['customer_id', 'product_id']) AS column_name, unnest([customer_id, product_id]) AS key_value
    FROM raw_orders
)
WHERE key_value <> ''
GROUP BY column_name, key_value
HAVING count(*) * 200 >= (SELECT count(*) FROM raw_orders)
