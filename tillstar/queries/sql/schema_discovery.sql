WITH counts AS (
    SELECT table_name, column_name, position, count(value) AS filled,
        count(TRY_CAST({{read_whole value}} AS INTEGER)) AS small_values,
        count({{read_whole value}}) AS whole_values, count({{read_decimal value}}) AS numeric_values,
        count({{read_date value}}) FILTER (value LIKE '____-%') AS iso_dates,
        count(*) FILTER (lower(value) IN ('true', 'false')) AS booleans
    FROM {{raw_values}}
    GROUP BY ALL
)
SELECT * EXCLUDE (small_values, booleans),
    CASE filled
        WHEN 0 THEN 'string'
        WHEN small_values THEN 'int'
        WHEN whole_values THEN 'bigint'
        WHEN numeric_values THEN 'double'
        WHEN iso_dates THEN 'date'
        WHEN booleans THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM counts
