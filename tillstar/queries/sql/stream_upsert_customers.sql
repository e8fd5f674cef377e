WITH newest AS (
    SELECT *, min(received_at) OVER (PARTITION BY customer_id) AS first_received
    FROM {{customer_rows customer_feed}}
    WHERE {{customer_fits}}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC, feed_id DESC) = 1
)
SELECT customer_id, m.first_name, m.last_name, m.email, m.state, day AS signup_date,
    m.email IS NOT NULL AS has_valid_email, coalesce(stored.loaded_at, first_received) AS loaded_at
FROM newest m LEFT JOIN wh_customers stored USING (customer_id)
UNION ALL SELECT * FROM wh_customers ANTI JOIN newest USING (customer_id)
