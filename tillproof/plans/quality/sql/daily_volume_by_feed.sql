SELECT 'orders' AS feed, order_day AS volume_day, count(*) AS daily_count FROM read_orders GROUP BY 2
UNION ALL
SELECT 'kiosk', sold_at::DATE, count(*) FROM read_kiosk GROUP BY 2
