SELECT '@' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count, count(*) AS distinct_keys,
    row_count - distinct_keys AS surplus_rows, coalesce(max(copies), 0) AS max_copies, surplus_rows = 0 AS passed
FROM (SELECT count(*) AS copies FROM @ AS checked(id) GROUP BY nullif(CAST(id AS VARCHAR), ''))
