SELECT event_type, event_count, (20000 * event_count + n) // nullif(2 * n, 0) / 100 AS pct_of_total
FROM (SELECT event_type, count(*) AS event_count, sum(count(*)) OVER () AS n FROM payment_events GROUP BY 1)
