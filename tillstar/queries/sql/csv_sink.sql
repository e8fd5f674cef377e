SELECT nullif(COLUMNS(*), '') FROM raw_products
