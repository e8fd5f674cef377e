WITH priced AS (
    SELECT *, {{read_decimal unit_price}} AS price
    FROM (SELECT extract_date, nullif(COLUMNS(* EXCLUDE extract_date), '') FROM product_extracts)
), best AS (
    SELECT * FROM priced
    QUALIFY row_number() OVER (
        PARTITION BY extract_date, product_id ORDER BY price IS NULL, product_name, category, unit_price
    ) = 1
), entries AS (
    SELECT product_id, price, extract_date FROM best
    WHERE length(product_id) <= 20 AND coalesce(length(product_name), 0) <= 255 AND coalesce(length(category), 0) <= 100
    UNION ALL SELECT product_id, unit_price, NULL FROM wh_products
), starts AS (
    SELECT * FROM entries
    QUALIFY [price] IS DISTINCT FROM lag([price]) OVER (PARTITION BY product_id ORDER BY extract_date NULLS FIRST)
), history AS (
    SELECT product_id, CAST(row_number() OVER in_time AS INTEGER) AS version, price AS list_price,
        extract_date AS valid_from, lead(extract_date) OVER in_time AS valid_to
    FROM starts
    WINDOW in_time AS (PARTITION BY product_id ORDER BY extract_date NULLS FIRST)
), sales AS (
    SELECT product_id AS sold, date, quantity, unit_price_at_order AS paid
    FROM {{merge_fact_orders}} facts JOIN {{merge_dim_date}} dates USING (date_key)
    WHERE paid IS NOT NULL
)
SELECT history.*, count(paid) AS order_count, count(*) FILTER (paid < list_price) AS below_list,
    coalesce(sum(quantity * paid), 0) AS paid_revenue, coalesce(sum(quantity * list_price), 0) AS list_revenue
FROM history LEFT JOIN sales
    ON sold = product_id AND (valid_from IS NULL OR date >= valid_from) AND (valid_to IS NULL OR date < valid_to)
GROUP BY ALL
