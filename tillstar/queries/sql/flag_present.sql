SELECT customer_id, email, email IS NOT NULL AS has_valid_email FROM {{customer_rows raw_customers}}
