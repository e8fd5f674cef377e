WITH rejected AS (
    SELECT *, regexp_replace(trim(order_date, ' '), '[ T]\d\d:\d\d(:\d\d)?$', '') AS bare_date
    FROM {{order_quarantine}} ANTI JOIN {{build_fact_orders}} USING (order_id)
    WHERE order_id IS NOT NULL
), mended AS (
    SELECT order_id, customer_id, product_id, reason, bare_date,
        coalesce(nullif(regexp_replace(trim(quantity, ' '), '^([+-]?\d+)\.0*$', '\1'), ''), quantity) AS quantity,
        CASE
            WHEN regexp_full_match(bare_date, '\d{8}') THEN regexp_replace(bare_date, '(....)(..)(..)', '\1-\2-\3')
            ELSE regexp_replace(bare_date, '\b(\d)\b', '0\1', 'g')
        END AS order_date,
        coalesce(nullif(regexp_replace(
            regexp_replace(trim(unit_price_at_order, ' '), '^\$(\d)', '\1'), '^(\d+),(\d\d?)$', '\1.\2'
        ), ''), unit_price_at_order) AS unit_price_at_order
    FROM rejected
), best AS (
    SELECT * FROM {{order_rows mended}}
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY quantity IS NULL, customer_id, product_id, quantity, bare_date, unit_price_at_order, reason
    ) = 1
)
SELECT order_id, customer_id, product_id, date_key, coalesce(units, 1) AS quantity, price AS unit_price_at_order,
    total AS line_total, units IS NULL AS quantity_was_imputed, reason AS rejected_for
FROM best
