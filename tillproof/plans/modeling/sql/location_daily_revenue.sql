SELECT
    feed, business_day, location_id, building, profit_center,
    count(*) AS transactions,
    sum(money)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT 'orders' AS feed, order_day AS business_day, location_id AS place, money
    FROM latest_orders
    LEFT JOIN venue_locations USING (venue_key)
    UNION ALL
    SELECT 'kiosk', local_time::DATE, kiosk_id, money FROM latest_kiosk
)
LEFT JOIN locations ON location_id = place
WHERE business_day IS NOT NULL AND money IS NOT NULL
GROUP BY ALL
