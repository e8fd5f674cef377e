WITH judged AS (
    SELECT *, CAST(received_at AS DATE) AS delivery_date,
        usable AND row_number() OVER (
            PARTITION BY delivery_date, order_id, usable
            ORDER BY quantity IS NULL, customer_id, product_id, quantity, order_date, unit_price_at_order
        ) = 1 AS is_fact,
        customer_id IN (SELECT customer_id FROM wh_customers UNION SELECT customer_id FROM customer_feed)
            AS has_customer,
        product_id IN (SELECT product_id FROM wh_products) AS has_product
    FROM {{order_rows order_feed}}
)
SELECT delivery_date, count(*) AS messages, count(*) FILTER (is_fact) AS facts,
    count(*) FILTER (is_fact AND has_customer IS NOT TRUE) AS unknown_customers,
    count(*) FILTER (is_fact AND has_product IS NOT TRUE) AS unknown_products,
    count(*) FILTER (is_fact AND units NOT BETWEEN 1 AND 100) AS bad_quantities,
    count(*) FILTER (is_fact AND total NOT BETWEEN 0 AND 100000) AS bad_totals,
    unknown_customers + unknown_products + bad_quantities + bad_totals = 0 AS published
FROM judged
GROUP BY delivery_date
