WITH checks AS {{quality_suite}}, built AS {{table_row_counts}}
SELECT 'discover' AS stage, table_name || '.' || column_name AS item, inferred_type AS outcome
FROM {{schema_discovery}}
UNION ALL SELECT 'transform', table_name, CAST(row_count AS VARCHAR) FROM built
UNION ALL SELECT 'validate', check_name, if(passed, 'PASS', 'FAIL') FROM checks
    WHERE position <= (SELECT coalesce(min(position), 9) FROM checks WHERE NOT passed)
UNION ALL SELECT 'write', table_name, CAST(row_count AS VARCHAR) FROM built
    WHERE (SELECT bool_and(passed) FROM checks)
