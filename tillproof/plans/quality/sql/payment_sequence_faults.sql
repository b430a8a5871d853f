WITH stories AS (
    SELECT
        order_id,
        bool_or(event_type = 'payment_intent.succeeded') AS was_paid,
        bool_or(event_type = 'charge.refunded') AS was_refunded,
        min(event_time) FILTER (event_type = 'payment_intent.created') AS created_at,
        min(event_time) FILTER (event_type = 'payment_intent.succeeded') AS paid_at,
        min(event_time) FILTER (event_type = 'charge.refunded') AS refunded_at,
        (sum(cents) FILTER (event_type = 'payment_intent.succeeded'))::BIGINT AS paid_cents,
        (sum(cents) FILTER (event_type = 'charge.refunded'))::BIGINT AS refunded_cents
    FROM (SELECT DISTINCT order_id, event_id, event_type, event_time, cents FROM read_payments WHERE order_id <> '')
    GROUP BY order_id
), faults AS (
    SELECT *, 'paid_before_creation' AS fault FROM stories WHERE paid_at < created_at
    UNION ALL SELECT *, 'refund_before_payment' FROM stories WHERE refunded_at < paid_at
    UNION ALL SELECT *, 'refund_without_payment' FROM stories WHERE was_refunded AND NOT was_paid
    UNION ALL SELECT *, 'refund_above_payment' FROM stories WHERE refunded_cents > paid_cents
)
SELECT order_id, fault, paid_at, refunded_at, paid_cents, refunded_cents
FROM faults
