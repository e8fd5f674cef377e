WITH sales AS (FROM wh_orders JOIN wh_products USING (product_id) JOIN wh_dates USING (date_key))
SELECT year, month, category, sum(line_total) AS revenue, count(DISTINCT order_id) AS order_count
FROM sales
GROUP BY ALL
ORDER BY year, month, revenue DESC NULLS LAST
