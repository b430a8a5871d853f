WITH compared AS (
    SELECT
        order_id,
        unnest(['location_id', 'customer_id']) AS field,
        unnest([venue_locations.location_id, latest_orders.customer_id]) AS order_value,
        unnest([read_payments.location_id, read_payments.customer_id]) AS payment_value
    FROM latest_orders
    LEFT JOIN venue_locations USING (venue_key)
    JOIN read_payments USING (order_id)
    WHERE event_type = 'payment_intent.succeeded'
)
SELECT *, count(*) AS events
FROM compared
WHERE order_value <> payment_value AND order_value <> '' AND payment_value <> ''
GROUP BY ALL
