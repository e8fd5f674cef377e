WITH gate AS (SELECT bool_and(passed) AS loaded FROM {{quality_suite}})
SELECT *, false AS loaded FROM {{monthly_revenue_by_category}} WHERE NOT (SELECT loaded FROM gate)
UNION ALL
SELECT *, true FROM {{incremental_revenue_report}} WHERE (SELECT loaded FROM gate)
