SELECT venue, venue_key, count(*) AS order_count, count(*) OVER (PARTITION BY venue_key) AS variants
FROM read_orders
GROUP BY venue, venue_key
