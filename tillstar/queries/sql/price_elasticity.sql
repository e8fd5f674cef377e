WITH centred AS (
    SELECT category, product_id,
        ln(unit_price_at_order) - avg(ln(unit_price_at_order)) OVER same_product AS x,
        ln(quantity) - avg(ln(quantity)) OVER same_product AS y,
        unit_price_at_order > min(unit_price_at_order) OVER same_product AS varies
    FROM wh_orders JOIN wh_products USING (product_id)
    WHERE NOT quantity_was_imputed AND quantity > 0 AND unit_price_at_order > 0 AND isfinite(unit_price_at_order)
    WINDOW same_product AS (PARTITION BY product_id)
), fitted AS (
    SELECT category, count(*) AS order_count, count(DISTINCT product_id) AS product_count,
        CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS slope
    FROM centred
    GROUP BY category
)
SELECT category, order_count, product_count, if(abs(slope) <= 1e-9, 0, slope) AS elasticity FROM fitted
