SELECT * FROM {{clean_customers}} WHERE {{customer_fits}}
