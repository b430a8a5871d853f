WITH paid AS (
    SELECT order_id, count(*) AS paid_times, sum(cents)::BIGINT AS paid_cents
    FROM (SELECT DISTINCT * FROM read_payments WHERE event_type = 'payment_intent.succeeded' AND order_id <> '')
    GROUP BY order_id
)
SELECT
    order_id,
    (money::DECIMAL(28, 2) * 100)::BIGINT AS order_cents,
    coalesce(paid_times, 0) AS payments,
    paid_cents,
    CASE
        WHEN copies IS NULL THEN 'no_order'
        WHEN payments = 0 THEN 'no_payment'
        WHEN payments > 1 THEN 'paid_repeatedly'
        WHEN order_cents IS NULL OR paid_cents IS NULL THEN 'unreadable'
        WHEN order_cents = paid_cents THEN 'matched'
        ELSE 'amount_differs'
    END AS status
FROM latest_orders
FULL JOIN paid USING (order_id)
