SELECT
    kiosk_id,
    lag(sold_at) OVER (PARTITION BY kiosk_id ORDER BY sold_at) AS last_before,
    sold_at AS first_after,
    (epoch_us(sold_at) - epoch_us(last_before)) / 3600000000 AS silent_hours
FROM read_kiosk
WHERE kiosk_id <> '' AND sold_at::DATE BETWEEN DATE '2025-08-25' AND DATE '2026-02-09'
QUALIFY silent_hours > 24
