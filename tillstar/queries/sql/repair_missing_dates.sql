SELECT date_key,
    CASE WHEN date_key BETWEEN 10101 AND 99991231
        THEN TRY_CAST(printf('%04d-%02d-%02d', date_key // 10000, date_key // 100 % 100, date_key % 100) AS DATE)
    END AS date,
    count(*) AS fact_rows, sum(line_total) AS revenue, min(loaded_at) AS first_loaded_at
FROM wh_orders ANTI JOIN wh_dates USING (date_key)
GROUP BY date_key
