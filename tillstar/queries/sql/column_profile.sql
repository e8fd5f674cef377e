WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM {{raw_values}}
)
SELECT table_name, column_name, count(value) AS filled, count(DISTINCT value) AS distinct_values,
    CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length,
    count(*) FILTER (starts_with(value, ' ') OR ends_with(value, ' ')) AS padded,
    count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii,
    first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
FROM cells
GROUP BY ALL
