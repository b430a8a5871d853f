SELECT order_id, count(DISTINCT event_id) AS payment_events
FROM read_payments AS named
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_rows WHERE order_id = named.order_id)
GROUP BY order_id
