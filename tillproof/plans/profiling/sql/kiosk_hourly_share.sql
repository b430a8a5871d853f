WITH hours AS (
    SELECT hour(sold_at)::INT AS hour_of_day, count(*) AS transaction_count, sum(count(*)) OVER () AS n
    FROM read_kiosk
    GROUP BY 1
), known AS (
    SELECT * FROM hours WHERE hour_of_day IS NOT NULL
)
SELECT
    hour_of_day,
    transaction_count,
    (20000 * transaction_count + n) // nullif(2 * n, 0) / 100 AS pct_of_total,
    coalesce(hour_of_day = (SELECT hour_of_day FROM known ORDER BY transaction_count DESC, 1 LIMIT 1), false)
        AS is_peak,
    coalesce(hour_of_day = (SELECT hour_of_day FROM known ORDER BY transaction_count, 1 LIMIT 1), false) AS is_low
FROM hours
