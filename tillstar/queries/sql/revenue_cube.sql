SELECT
    coalesce(nullif(concat_ws(
        ',', if(grouping(year) = 0, 'year', NULL), if(grouping(quarter) = 0, 'quarter', NULL),
        if(grouping(category) = 0, 'category', NULL), if(grouping(state) = 0, 'state', NULL)
    ), ''), 'total') AS grouped_by,
    year, quarter, category, state, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
    sum(line_total) AS revenue
FROM wh_orders
JOIN wh_dates USING (date_key)
JOIN wh_products USING (product_id)
JOIN wh_customers USING (customer_id)
GROUP BY ROLLUP (year, quarter), CUBE (category, state)
HAVING count(*) > 0
