WITH cells AS (
    SELECT 'orders.total' AS field, total AS raw_value, amount IS NULL AS unreadable FROM read_orders
    UNION ALL SELECT 'orders.order_date', order_date, order_day IS NULL FROM read_orders
    UNION ALL SELECT 'kiosk.total', total, amount IS NULL FROM read_kiosk
    UNION ALL SELECT 'kiosk.txn_time', txn_time, sold_at IS NULL FROM read_kiosk
    UNION ALL SELECT 'payments.amount', amount_text, cents IS NULL FROM read_payments
    UNION ALL SELECT 'swipes.swipes', swipes, swipe_count IS NULL FROM read_swipes
    UNION ALL SELECT 'swipes.report_date', report_date, swipe_day IS NULL FROM read_swipes
)
SELECT field, raw_value, count(*) AS occurrences,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY field) AS pct_of_filled
FROM cells
WHERE raw_value <> ''
GROUP BY field, raw_value, unreadable
QUALIFY unreadable
