WITH counts AS (
    SELECT feed, day AS volume_day, count(blank_id) AS daily_count
    FROM (
        SELECT feed, DATE '2025-08-25' + unnest(range(169))::INT AS day
        FROM (SELECT unnest(['orders', 'kiosk', 'payments', 'swipes']) AS feed)
    )
    LEFT JOIN feed_readings USING (feed, day)
    GROUP BY 1, 2
)
SELECT *, coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM (
    SELECT *, (daily_count - avg(daily_count) OVER own) / nullif(stddev_samp(daily_count) OVER own, 0) AS z_score
    FROM counts
    WINDOW own AS (PARTITION BY feed)
)
