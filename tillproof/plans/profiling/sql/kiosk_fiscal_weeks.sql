SELECT
    (date_trunc('week', local_time - INTERVAL '3 days 4 hours') + INTERVAL '3 days')::DATE AS week_start,
    kiosk_id,
    count(*) AS transactions,
    sum(money)::DECIMAL(28, 2) AS revenue
FROM read_kiosk
WHERE sold_at IS NOT NULL
GROUP BY 1, 2
