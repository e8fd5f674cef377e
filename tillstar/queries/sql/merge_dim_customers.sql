WITH incoming AS {{loadable_customers}}
SELECT incoming.*, coalesce(stored.loaded_at, {{load_time}}) AS loaded_at
FROM incoming LEFT JOIN wh_customers stored USING (customer_id)
UNION ALL SELECT * FROM wh_customers ANTI JOIN incoming USING (customer_id)
