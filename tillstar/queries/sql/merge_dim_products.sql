WITH incoming AS {{loadable_products}}
SELECT incoming.*, coalesce(stored.loaded_at, {{load_time}}) AS loaded_at
FROM incoming LEFT JOIN wh_products stored USING (product_id)
UNION ALL SELECT * FROM wh_products ANTI JOIN incoming USING (product_id)
