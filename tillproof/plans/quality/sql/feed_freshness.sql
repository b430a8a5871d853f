SELECT
    feed,
    max(day) AS latest_date,
    (DATE '2026-02-10' - latest_date)::INT AS days_behind,
    max(day) FILTER (day <= DATE '2026-02-10') AS latest_past_date,
    (DATE '2026-02-10' - latest_past_date)::INT AS past_days_behind
FROM (SELECT unnest(['orders', 'kiosk', 'payments', 'swipes']) AS feed)
LEFT JOIN feed_readings USING (feed)
GROUP BY feed
