SELECT order_id, count(*) AS event_count, string_agg(DISTINCT event_type, ', ' ORDER BY event_type) AS event_types
FROM read_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
ORDER BY event_count DESC, order_id
LIMIT 20
