WITH numbered AS (
    SELECT DISTINCT rtrim(order_id, '0123456789') AS series, regexp_extract(order_id, '\d+$')::BIGINT AS number
    FROM order_rows
    WHERE regexp_full_match(order_id, '\D*\d{1,12}')
)
SELECT
    series,
    number + 1 AS gap_start,
    lead(number) OVER (PARTITION BY series ORDER BY number) - 1 AS gap_end,
    gap_end - number AS missing_orders
FROM numbered
QUALIFY gap_end >= gap_start
