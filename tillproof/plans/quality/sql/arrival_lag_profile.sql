WITH days AS (
    SELECT 'orders' AS feed, order_day AS day, loaded_at FROM read_orders
    UNION ALL SELECT 'kiosk', sold_at::DATE, loaded_at FROM read_kiosk
    UNION ALL SELECT 'swipes', swipe_day, loaded_at FROM read_swipes
), lags AS (
    SELECT feed, (timezone('UTC', loaded_at)::DATE - day)::INT AS lag_days, count(*) AS row_count
    FROM days
    WHERE day IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    100 * sum(row_count) OVER (PARTITION BY feed ORDER BY lag_days) / sum(row_count) OVER (PARTITION BY feed)
        AS cumulative_pct
FROM lags
