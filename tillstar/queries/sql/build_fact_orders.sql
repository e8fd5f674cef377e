SELECT * FROM {{facts_of raw_orders}}
