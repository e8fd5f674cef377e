SELECT * FROM {{clean_products}}
WHERE length(product_id) <= 20 AND coalesce(length(product_name), 0) <= 255
    AND coalesce(length(category), 0) <= 100
