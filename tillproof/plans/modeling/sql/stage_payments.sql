SELECT
    event_id,
    coalesce(events.event_type, 'unknown') AS event_type,
    event_time,
    cents AS amount_cents,
    (cents * 0.01)::DECIMAL(18, 2) AS amount,
    nullif(order_id, '') AS order_id,
    nullif(location_id, '') AS location_id,
    nullif(customer_id, '') AS customer_id,
    count(*) OVER (PARTITION BY event_id) AS copies
FROM read_payments AS events
WHERE event_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY events.event_type DESC NULLS LAST, created DESC NULLS LAST, payload DESC NULLS LAST
) = 1
