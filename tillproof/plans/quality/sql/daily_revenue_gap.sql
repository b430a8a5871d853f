SELECT
    revenue_day,
    sum(ordered)::DECIMAL(28, 2) AS order_revenue,
    sum(paid)::DECIMAL(28, 2) AS payment_revenue,
    (sum(ordered) - sum(paid))::DECIMAL(28, 2) AS gap,
    100 * gap::DOUBLE / nullif(order_revenue::DOUBLE, 0) AS gap_pct
FROM (
    SELECT order_day AS revenue_day, money AS ordered, 0 AS paid FROM read_orders WHERE money IS NOT NULL
    UNION ALL
    SELECT event_time::DATE, 0, cents * 0.01
    FROM read_payments
    WHERE event_type = 'payment_intent.succeeded' AND cents IS NOT NULL
)
GROUP BY revenue_day
