WITH patterns AS (
    SELECT 'order_rows' AS table_name, to_json(order_rows) AS cells FROM order_rows
    UNION ALL SELECT 'kiosk_txns', to_json(kiosk_txns) FROM kiosk_txns
    UNION ALL SELECT 'payment_events', to_json(payment_events) FROM payment_events
    UNION ALL SELECT 'hall_swipes', to_json(hall_swipes) FROM hall_swipes
), counted AS (
    SELECT
        table_name,
        [name FOR name IN json_keys(cells) IF coalesce(json_extract_string(cells, name), '') = ''] AS blank_columns,
        count(*) AS row_count
    FROM patterns
    GROUP BY ALL
)
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY table_name) AS pct_of_rows
FROM counted
