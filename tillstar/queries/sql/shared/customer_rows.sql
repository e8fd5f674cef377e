-- Every row of a table with the raw customer columns, with its signup day.
SELECT * REPLACE (
    nullif(customer_id, '') AS customer_id, nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name, nullif(email, '') AS email, nullif(state, '') AS state,
    nullif(signup_date, '') AS signup_date
), {{read_date signup_date}} AS day
FROM @
