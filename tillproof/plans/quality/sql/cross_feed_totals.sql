SELECT 'orders' AS feed, count(DISTINCT order_id) AS unique_transactions, fsum(amount) AS total_revenue
FROM read_orders
UNION ALL
SELECT 'kiosk', count(DISTINCT transaction_id), fsum(amount)
FROM read_kiosk
UNION ALL
SELECT 'payments', count(DISTINCT order_id), sum(cents) / 100
FROM read_payments
WHERE event_type = 'payment_intent.succeeded'
