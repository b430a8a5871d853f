WITH counts (table_name, column_name, expected, missing_rows, n) AS (
    SELECT 'order_rows', 'customer_id', 15, count(*) FILTER (coalesce(customer_id, '') = ''), count(*) FROM order_rows
    UNION ALL
    SELECT 'order_rows', 'meal_plan_id', 50, count(*) FILTER (coalesce(meal_plan_id, '') = ''), count(*) FROM order_rows
    UNION ALL
    SELECT 'kiosk_txns', 'venue_name', 10, count(*) FILTER (coalesce(venue_name, '') = ''), count(*) FROM kiosk_txns
    UNION ALL
    SELECT 'kiosk_txns', 'payment_method', 100, count(*) - count(payment_method), count(*) FROM kiosk_txns
    UNION ALL
    SELECT 'kiosk_txns', 'customer_id', 100, count(*) - count(customer_id), count(*) FROM kiosk_txns
)
SELECT
    table_name,
    column_name,
    expected::DOUBLE AS expected_pct,
    missing_rows,
    (20000 * missing_rows + n) // nullif(2 * n, 0) / 100 AS actual_pct,
    if(actual_pct BETWEEN expected - 5 AND expected + 5, 'PASS', 'FAIL') AS status
FROM counts
