WITH records AS (
    SELECT 'dim_customers' AS table_name, customer_id, CAST(0 AS BIGINT) AS entry, first_name, last_name, email, state,
        has_valid_email
    FROM {{merge_dim_customers}}
    UNION ALL SELECT 'customer_history', customer_id, version, first_name, last_name, email, state, NULL
    FROM {{customer_history}}
    UNION ALL SELECT 'load_quarantine', customer_id, 0, first_name, last_name, email, state, NULL
    FROM {{clean_customers}} WHERE {{customer_fits}} IS NOT TRUE
    UNION ALL SELECT 'feed_quarantine', customer_id, feed_id, first_name, last_name, email, state, NULL
    FROM {{customer_rows customer_feed}} WHERE {{customer_fits}} IS NOT TRUE
), named AS (
    SELECT *, (customer_id IN (SELECT customer_id FROM erasure_requests WHERE customer_id <> '')) IS TRUE AS requested
    FROM records
), judged AS (
    SELECT *, requested OR (
        table_name LIKE '%quarantine' AND email IN (SELECT email FROM named WHERE requested AND contains(email, '@'))
    ) IS TRUE AS erased
    FROM named
)
SELECT table_name, customer_id, entry, if(erased, NULL, first_name) AS first_name,
    if(erased, NULL, last_name) AS last_name, if(erased, NULL, email) AS email, state,
    if(erased AND table_name = 'dim_customers', false, has_valid_email) AS has_valid_email, erased,
    coalesce(order_count, 0) AS order_count
FROM judged
LEFT JOIN (SELECT customer_id, count(*) AS order_count FROM wh_orders GROUP BY customer_id) USING (customer_id)
