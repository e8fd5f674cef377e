SELECT * FROM {{key_copies raw_customers}}
UNION ALL {{key_copies raw_products}}
UNION ALL {{key_copies raw_orders}}
UNION ALL {{key_copies wh_customers}}
UNION ALL {{key_copies wh_products}}
UNION ALL {{key_copies wh_dates}}
UNION ALL {{key_copies wh_orders}}
