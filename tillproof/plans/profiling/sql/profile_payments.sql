SELECT
    count(*) AS total_events,
    count(DISTINCT event_id) AS unique_event_ids,
    count(DISTINCT event_type) AS unique_event_types,
    min(created) AS min_created,
    max(created) AS max_created,
    min(cents) AS min_cents,
    max(cents) AS max_cents,
    avg(cents) AS avg_cents,
    stddev_samp(cents) AS stddev_cents,
    min(cents) / 100 AS min_dollars,
    max(cents) / 100 AS max_dollars,
    avg(cents) / 100 AS avg_dollars,
    count(order_id) AS has_order_id,
    count(location_id) AS has_location_id,
    count(customer_id) AS has_customer_id
FROM read_payments
