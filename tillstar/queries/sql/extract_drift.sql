WITH sides AS (
    SELECT true AS is_old, quantity, unit_price_at_order, line_total FROM wh_orders
    UNION ALL SELECT false, quantity, unit_price_at_order, line_total FROM {{build_fact_orders}}
), measured AS (
    SELECT is_old, unnest(['quantity', 'unit_price_at_order', 'line_total']) AS measure,
        round(unnest([quantity, unit_price_at_order, line_total]), 6) AS value
    FROM sides
), counted AS (
    SELECT measure, value, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count,
        sum(value) FILTER (is_old) AS old_sum, sum(value) FILTER (NOT is_old) AS new_sum
    FROM measured
    WHERE value IS NOT NULL
    GROUP BY measure, value
), shares AS (
    SELECT *,
        sum(old_count) OVER up_to / nullif(sum(old_count) OVER whole, 0) AS old_share,
        sum(new_count) OVER up_to / nullif(sum(new_count) OVER whole, 0) AS new_share
    FROM counted
    WINDOW whole AS (PARTITION BY measure), up_to AS (PARTITION BY measure ORDER BY value)
)
SELECT measure, CAST(coalesce(sum(old_count), 0) AS BIGINT) AS warehouse_values,
    CAST(coalesce(sum(new_count), 0) AS BIGINT) AS extract_values,
    sum(old_sum) / warehouse_values AS warehouse_mean, sum(new_sum) / extract_values AS extract_mean,
    max(abs(old_share - new_share)) AS max_gap
FROM (VALUES ('quantity'), ('unit_price_at_order'), ('line_total')) AS wanted(measure)
LEFT JOIN shares USING (measure)
GROUP BY measure
