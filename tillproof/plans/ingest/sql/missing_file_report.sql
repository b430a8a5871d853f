WITH owed AS (
    SELECT *, DATE '2026-02-03' + unnest(range(7))::INT AS file_day
    FROM (SELECT site_id, unnest(['orders', 'kiosk', 'payments', 'swipes']) AS feed FROM landed_files GROUP BY site_id)
)
SELECT
    *,
    if(feed = 'orders' AND file_day = DATE '2026-02-09', 'error', 'warning') AS severity,
    (count(*) OVER (PARTITION BY site_id, feed))::INT AS feed_days_missing
FROM owed
WHERE NOT EXISTS (
    SELECT 1 FROM landed_files
    WHERE site_id = owed.site_id AND feed = owed.feed
        AND regexp_extract(file_name, '(_[0-9_]{10})\.[^.]+$', 1) = strftime(file_day, '_%Y_%m_%d')
)
