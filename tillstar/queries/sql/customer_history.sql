WITH entries AS (
    SELECT customer_id, first_name, last_name, email, state, sent_at
    FROM {{customer_rows customer_feed}}
    WHERE customer_id IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY customer_id, sent_at)
    UNION ALL SELECT customer_id, first_name, last_name, email, state, NULL FROM wh_customers
), starts AS (
    SELECT * FROM entries
    QUALIFY [first_name, last_name, email, state] IS DISTINCT FROM
        lag([first_name, last_name, email, state]) OVER (PARTITION BY customer_id ORDER BY sent_at NULLS FIRST)
)
SELECT customer_id, CAST(row_number() OVER in_time AS INTEGER) AS version, first_name, last_name, email, state,
    sent_at AS valid_from, lead(sent_at) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY sent_at NULLS FIRST)
