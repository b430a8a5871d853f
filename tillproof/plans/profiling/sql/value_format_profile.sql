WITH cells AS (
    SELECT 'order_rows' AS table_name, unnest(['order_id', 'order_date', 'total']) AS column_name,
        unnest([order_id, order_date, total]) AS value
    FROM order_rows
    UNION ALL
    SELECT 'kiosk_txns', unnest(['txn_time', 'kiosk_id', 'total']), unnest([txn_time, kiosk_id, total])
    FROM kiosk_txns
)
SELECT
    table_name,
    column_name,
    regexp_replace(regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')
        AS shape,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS pct_of_rows,
    min(value) AS example
FROM cells
GROUP BY 1, 2, 3
