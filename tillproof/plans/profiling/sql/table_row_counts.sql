SELECT
    'order_rows' AS table_name, count(*) AS row_count, (SELECT count(*)::INT FROM (DESCRIBE order_rows)) AS column_count
FROM order_rows
UNION ALL
SELECT 'kiosk_txns', count(*), (SELECT count(*)::INT FROM (DESCRIBE kiosk_txns))
FROM kiosk_txns
UNION ALL
SELECT 'payment_events', count(*), (SELECT count(*)::INT FROM (DESCRIBE payment_events))
FROM payment_events
UNION ALL
SELECT 'hall_swipes', count(*), (SELECT count(*)::INT FROM (DESCRIBE hall_swipes))
FROM hall_swipes
UNION ALL
SELECT 'locations', count(*), (SELECT count(*)::INT FROM (DESCRIBE locations))
FROM locations
UNION ALL
SELECT 'products', count(*), (SELECT count(*)::INT FROM (DESCRIBE products))
FROM products
UNION ALL
SELECT 'meal_plans', count(*), (SELECT count(*)::INT FROM (DESCRIBE meal_plans))
FROM meal_plans
