WITH sold AS (
    SELECT kiosk_id, hour(local_time) AS hour, count(*) AS n
    FROM read_kiosk
    WHERE kiosk_id <> '' AND sold_at IS NOT NULL
    GROUP BY 1, 2
), all_hours AS (
    SELECT kiosk_id, hour::INT AS hour, coalesce(n, 0) AS n
    FROM (SELECT kiosk_id, unnest(range(24)) AS hour FROM (SELECT DISTINCT kiosk_id FROM sold))
    LEFT JOIN sold USING (kiosk_id, hour)
)
SELECT
    kiosk_id,
    sum(n)::BIGINT AS transactions,
    first(hour ORDER BY n DESC, hour) AS peak_hour,
    max(n) AS peak_transactions,
    first(hour ORDER BY n, hour) AS low_hour,
    min(n) AS low_transactions,
    100 * max(n) / sum(n) AS peak_pct
FROM all_hours
GROUP BY kiosk_id
