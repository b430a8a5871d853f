WITH days AS (
    SELECT
        feed, site_id,
        try_strptime(regexp_extract(file_name, '_(\d{4}_\d\d_\d\d)\.[^.]+$', 1), '%Y_%m_%d') AS file_day,
        (floor(epoch(min(arrived_at))) - epoch(timezone('America/Los_Angeles', file_day + INTERVAL 1 DAY)))
            / 3600 AS delay
    FROM landed_files
    WHERE file_day IS NOT NULL
    GROUP BY feed, site_id, file_day
)
SELECT
    feed,
    site_id,
    count(*) AS days_sent,
    count(*) FILTER (delay > 12) AS late_days,
    100 * count(*) FILTER (delay <= 12) / count(*) AS on_time_pct,
    max(delay) AS max_delay_hours
FROM days
GROUP BY feed, site_id
