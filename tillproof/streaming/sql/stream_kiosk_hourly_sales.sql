SELECT
    date_trunc('hour', sold_at) AS hour_start, kiosk_id, count(*) AS transactions, sum(money)::DECIMAL(28, 2) AS revenue
FROM (SELECT DISTINCT transaction_id, txn_time, kiosk_id, total, sold_at, money FROM read_kiosk)
WHERE transaction_id <> '' AND sold_at IS NOT NULL
GROUP BY 1, 2
