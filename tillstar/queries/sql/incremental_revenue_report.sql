SELECT year, month, category, sum(line_total) AS revenue, count(DISTINCT order_id) AS order_count
FROM {{merge_fact_orders}}
JOIN {{merge_dim_date}} USING (date_key)
JOIN {{merge_dim_products}} USING (product_id)
GROUP BY year, month, category
