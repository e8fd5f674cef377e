WITH sales AS (
    SELECT year, month, category, product_id, CAST(sum(quantity) AS BIGINT) AS units,
        sum({{micros line_total}}) AS micros
    FROM wh_orders JOIN wh_dates USING (date_key) JOIN wh_products USING (product_id)
    WHERE line_total IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, category,
    CAST(row_number() OVER (PARTITION BY year, month, category ORDER BY micros DESC, product_id) AS INTEGER)
        AS place,
    product_id, units, micros / 1e6 AS revenue,
    micros / nullif(sum(micros) OVER (PARTITION BY year, month, category), 0) AS revenue_share
FROM sales
QUALIFY place <= 5
