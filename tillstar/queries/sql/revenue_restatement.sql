WITH earlier AS (
    SELECT order_id, year, month, category, line_total
    FROM wh_orders JOIN wh_dates USING (date_key) JOIN wh_products USING (product_id)
), later AS (
    SELECT order_id, year, month, category, line_total
    FROM {{merge_fact_orders}}
    JOIN {{merge_dim_date}} USING (date_key)
    JOIN {{merge_dim_products}} USING (product_id)
    SEMI JOIN earlier USING (year, month)
)
SELECT coalesce(b.year, a.year) AS year, coalesce(b.month, a.month) AS month,
    coalesce(b.category, a.category) AS category,
    count(b.order_id) AS orders_before, count(*) FILTER (b.order_id IS NULL) AS orders_gained,
    count(*) FILTER (a.order_id IS NULL) AS orders_lost, count(a.order_id) AS orders_after,
    coalesce(sum(b.line_total), 0) AS revenue_before, coalesce(sum(a.line_total), 0) AS revenue_after
FROM earlier b
FULL JOIN later a ON a.order_id = b.order_id AND a.year = b.year AND a.month = b.month
    AND a.category IS NOT DISTINCT FROM b.category
GROUP BY 1, 2, 3
