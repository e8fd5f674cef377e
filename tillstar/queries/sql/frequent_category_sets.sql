WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, category
    FROM wh_orders JOIN wh_products USING (product_id)
    WHERE category IS NOT NULL
), common AS (
    -- A rare category is in no frequent set, and would double the subsets of whoever bought from it.
    SELECT * FROM bought
    QUALIFY count(*) OVER (PARTITION BY category) * 20 >= (SELECT count(DISTINCT customer_id) FROM bought)
), subsets AS (
    SELECT customer_id, [category] AS categories FROM common
    UNION ALL
    SELECT customer_id, list_append(categories, category)
    FROM subsets JOIN common USING (customer_id)
    WHERE category > categories[-1]
)
SELECT categories, CAST(len(categories) AS INTEGER) AS set_size, count(*) AS customers,
    count(*) / (SELECT count(DISTINCT customer_id) FROM bought) AS support
FROM subsets
GROUP BY categories
HAVING customers >= 10 AND customers * 20 >= (SELECT count(DISTINCT customer_id) FROM bought)
