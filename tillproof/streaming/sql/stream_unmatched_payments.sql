SELECT DISTINCT event_id, order_id, event_time AS paid_at, cents AS amount_cents
FROM read_payments AS paid
WHERE event_type = 'payment_intent.succeeded' AND event_id <> '' AND order_id <> '' AND event_time IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM order_rows
        WHERE order_id = paid.order_id
            AND timezone('UTC', loaded_at) BETWEEN event_time - INTERVAL 24 HOURS AND event_time + INTERVAL 72 HOURS
    )
