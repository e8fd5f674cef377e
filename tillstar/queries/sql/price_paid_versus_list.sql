SELECT year, month, category, count(*) AS order_count,
    count(*) FILTER (unit_price_at_order < unit_price) AS below_list,
    sum(quantity * unit_price_at_order) AS paid_revenue, sum(quantity * unit_price) AS list_revenue,
    paid_revenue / list_revenue AS price_index
FROM wh_orders JOIN wh_dates USING (date_key) JOIN wh_products USING (product_id)
WHERE unit_price_at_order IS NOT NULL AND isfinite(unit_price) AND unit_price > 0
GROUP BY year, month, category
