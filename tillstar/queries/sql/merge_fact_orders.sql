WITH incoming AS {{loadable_facts}}
SELECT incoming.*, coalesce(stored.loaded_at, {{load_time}}) AS loaded_at
FROM incoming LEFT JOIN wh_orders stored USING (order_id)
UNION ALL SELECT * FROM wh_orders ANTI JOIN incoming USING (order_id)
