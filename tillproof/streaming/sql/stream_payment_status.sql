SELECT
    order_id,
    first(event_type ORDER BY event_time DESC, stage DESC) AS current_type,
    min(event_time) AS first_event_at,
    max(event_time) AS last_event_at,
    count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (stage = 2) AS failed_attempts,
    bool_or(stage = 3) AS was_paid
FROM read_payments
JOIN (
    VALUES
        ('payment_intent.created', 1),
        ('payment_intent.payment_failed', 2),
        ('payment_intent.succeeded', 3),
        ('charge.succeeded', 4),
        ('charge.refunded', 5)
) AS stages (event_type, stage) USING (event_type)
WHERE event_id <> '' AND order_id <> '' AND event_time IS NOT NULL
GROUP BY order_id
