WITH habits AS (
    SELECT product_id, first(quantity ORDER BY orders DESC, quantity) AS usual
    FROM (SELECT product_id, quantity, count(*) AS orders FROM wh_orders WHERE NOT quantity_was_imputed GROUP BY ALL)
    GROUP BY product_id
)
SELECT category, count(*) AS imputed_orders,
    count(*) FILTER (coalesce(usual, 1) > quantity) AS understated_orders,
    coalesce(sum(line_total), 0) AS booked_revenue,
    coalesce(sum(coalesce(usual, 1) * unit_price_at_order), 0) AS likely_revenue
FROM wh_orders JOIN wh_products USING (product_id) LEFT JOIN habits USING (product_id)
WHERE quantity_was_imputed
GROUP BY category
