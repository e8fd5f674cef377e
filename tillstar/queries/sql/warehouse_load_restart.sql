SELECT * FROM {{audit_loaded_at}}
UNION ALL
SELECT 'dim_date', NULL, count(*), count(DISTINCT date_key), NULL FROM {{merge_dim_date}} HAVING count(*) > 0
