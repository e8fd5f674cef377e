WITH earned AS (
    SELECT product_id, coalesce(sum({{micros line_total}}), 0) AS micros
    FROM wh_products LEFT JOIN wh_orders USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(micros) OVER best_first AS so_far,
        sum(micros) OVER () AS total
    FROM earned
    WINDOW best_first AS (ORDER BY micros DESC, product_id)
)
SELECT product_id, micros / 1e6 AS revenue, place, so_far / nullif(total, 0) AS cumulative_share,
    CASE
        WHEN (so_far - micros) * 100 < total * 80 THEN 'A'
        WHEN (so_far - micros) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
