SELECT customer_id, first_name, last_name, email, state, day AS signup_date,
    email IS NOT NULL AS has_valid_email
FROM (
    SELECT * FROM {{customer_rows raw_customers}}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY day IS NULL, first_name, last_name, email, state, signup_date
    ) = 1
)
