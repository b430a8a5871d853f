SELECT
    sold_at::DATE AS txn_day,
    count(*) AS transactions,
    min(sold_at) AS first_time,
    max(sold_at) AS last_time,
    count(*) FILTER (txn_time IS NULL OR txn_time NOT LIKE '%Z') AS not_marked_utc
FROM read_kiosk
GROUP BY 1
