-- The landed files of all four feeds.
SELECT 'orders' AS feed, * FROM order_files
UNION ALL SELECT 'kiosk', * FROM kiosk_files
UNION ALL SELECT 'payments', * FROM payment_files
UNION ALL SELECT 'swipes', * FROM hall_reports
