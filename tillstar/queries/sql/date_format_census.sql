WITH spelled(table_name, text) AS (
    SELECT 'raw_customers', signup_date FROM raw_customers
    UNION ALL SELECT 'raw_orders', order_date FROM raw_orders
    UNION ALL SELECT 'order_feed', order_date FROM order_feed
    UNION ALL SELECT 'customer_feed', signup_date FROM customer_feed
), classified AS (
    SELECT table_name, {{read_date text}} AS parsed,
        CASE
            WHEN coalesce(text, '') = '' THEN 'missing'
            WHEN parsed IS NULL THEN 'unreadable'
            WHEN text[5] = '-' THEN 'yyyy-MM-dd'
            WHEN text[3] = '/' THEN 'MM/dd/yyyy'
            ELSE 'dd-MM-yyyy'
        END AS spelling
    FROM spelled
)
SELECT table_name, spelling, count(*) AS row_count, min(parsed) AS earliest, max(parsed) AS latest,
    count(*) FILTER (spelling <> 'yyyy-MM-dd' AND day(parsed) <= 12 AND day(parsed) <> month(parsed))
        AS swappable_rows
FROM classified
GROUP BY ALL
