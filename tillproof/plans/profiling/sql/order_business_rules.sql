SELECT
    count(*) FILTER (amount < 0) AS negative_amounts,
    count(*) FILTER (amount > 1000) AS very_large_amounts,
    count(*) FILTER (order_day > DATE '2026-02-10') AS future_dates,
    count(*) FILTER (order_day < DATE '2020-01-01') AS very_old_dates,
    count(*) - count(amount) AS unreadable_amounts,
    count(*) - count(order_day) AS unreadable_dates,
    count(*) FILTER (
        amount NOT BETWEEN 0 AND 1000 OR order_day NOT BETWEEN DATE '2020-01-01' AND DATE '2026-02-10'
    ) AS rows_breaking_any,
    count(*) AS total_rows
FROM read_orders
