SELECT
    row_number() OVER (ORDER BY amount DESC NULLS LAST, order_id NULLS LAST) AS amount_rank,
    order_id,
    amount,
    count(*) OVER () AS total_rows
FROM read_orders
