WITH dated AS (SELECT date AS order_date, order_id FROM wh_orders JOIN wh_dates USING (date_key)),
days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
    FROM dated
), daily AS (
    SELECT order_date, count(order_id) AS order_count FROM days LEFT JOIN dated USING (order_date) GROUP BY ALL
), compared AS (
    SELECT d.order_date, d.order_count, CASE WHEN count(*) = 8 THEN median(e.order_count) END AS expected
    FROM daily d LEFT JOIN daily e ON d.order_date - e.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
SELECT *, CASE WHEN order_count < expected / 2 THEN 'low' WHEN order_count > expected * 2 THEN 'high' END AS alert
FROM compared
