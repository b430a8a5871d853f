SELECT venue_name, transaction_count, (20000 * transaction_count + n) // nullif(2 * n, 0) / 100 AS pct_of_total
FROM (SELECT venue_name, count(*) AS transaction_count, sum(count(*)) OVER () AS n FROM kiosk_txns GROUP BY 1)
