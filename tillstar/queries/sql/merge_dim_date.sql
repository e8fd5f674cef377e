SELECT * FROM wh_dates
UNION ALL SELECT * FROM {{build_dim_date}} ANTI JOIN wh_dates USING (date_key)
