WITH blanked AS (SELECT nullif(COLUMNS(*), '') FROM raw_products),
priced AS (SELECT *, {{read_decimal unit_price}} AS price FROM blanked),
best AS (
    SELECT * FROM priced
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY price IS NULL, product_name, category, unit_price
    ) = 1
)
SELECT product_id, product_name, category, price AS unit_price FROM best
