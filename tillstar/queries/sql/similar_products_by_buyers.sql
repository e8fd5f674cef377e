WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM wh_orders)
    QUALIFY buyers >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
    shared_buyers / (a.buyers + b.buyers - shared_buyers) AS similarity
FROM bought a JOIN bought b USING (customer_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING shared_buyers * 5 >= a.buyers + b.buyers - shared_buyers
