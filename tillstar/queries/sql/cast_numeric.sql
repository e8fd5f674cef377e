SELECT product_id, spelled, {{read_decimal spelled}} AS unit_price
FROM (SELECT product_id, unit_price AS spelled FROM raw_products)
