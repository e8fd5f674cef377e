WITH later AS {{checks_of order_feed}}
SELECT *,
    CASE
        WHEN (SELECT bool_and(passed) FROM later) THEN 2
        WHEN (SELECT bool_and(passed) FROM {{quality_suite}}) THEN 1
        ELSE 0
    END AS published_delivery,
    CASE
        WHEN (SELECT bool_and(passed) FROM later) THEN (SELECT count(*) FROM {{facts_of order_feed}})
        WHEN (SELECT bool_and(passed) FROM {{quality_suite}}) THEN (SELECT count(*) FROM {{build_fact_orders}})
        ELSE 0
    END AS published_facts
FROM later
