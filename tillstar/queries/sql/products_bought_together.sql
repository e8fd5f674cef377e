WITH items AS (SELECT DISTINCT customer_id, date_key, product_id FROM wh_orders),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS both_baskets,
    both_baskets / a.baskets AS confidence,
    confidence / (b.baskets / (SELECT count(DISTINCT (customer_id, date_key)) FROM items)) AS lift
FROM counted a JOIN counted b USING (customer_id, date_key)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING both_baskets >= 5 AND both_baskets * 5 >= a.baskets
