SELECT
    count(*) AS named_orders,
    count(*) FILTER (matched) AS matched_orders,
    named_orders - matched_orders AS unmatched_orders,
    100 * matched_orders / nullif(named_orders, 0) AS reconciliation_pct,
    count(*) FILTER (events > 1) AS multi_event_orders,
    avg(events) AS avg_events_per_order
FROM (
    SELECT count(*) AS events, order_id IN (SELECT order_id FROM order_rows) AS matched
    FROM read_payments
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
