WITH orders AS (
    SELECT CAST(floor(b.date_key / 100) AS BIGINT) AS was, CAST(floor(a.date_key / 100) AS BIGINT) AS now,
        a IS DISTINCT FROM b AS differs
    FROM {{merge_fact_orders}} a LEFT JOIN wh_orders b ON a.order_id = b.order_id
), months AS (SELECT was AS month_key FROM orders WHERE was IS NOT NULL UNION SELECT now FROM orders)
SELECT month_key,
    count(*) FILTER (was = month_key) AS rows_before,
    count(*) FILTER (was IS NULL) AS inserted,
    count(*) FILTER (was = now AND differs) AS changed,
    count(*) FILTER (now = month_key AND was <> now) AS moved_in,
    count(*) FILTER (was = month_key AND was <> now) AS moved_out,
    count(*) FILTER (now = month_key) AS rows_after,
    inserted + changed + moved_in + moved_out > 0 AS rewritten
FROM months JOIN orders ON month_key IN (was, now)
GROUP BY month_key
