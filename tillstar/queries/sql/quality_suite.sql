SELECT * FROM {{checks_of raw_orders}} ORDER BY position
