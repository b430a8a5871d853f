SELECT
    count(*) AS total_rows,
    count(DISTINCT transaction_id) AS unique_transactions,
    count(DISTINCT kiosk_id) AS unique_kiosks,
    count(DISTINCT venue_name) AS unique_venues,
    min(txn_time) AS min_time_text,
    max(txn_time) AS max_time_text,
    min(sold_at) AS first_time,
    max(sold_at) AS last_time,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    avg(amount) AS avg_amount,
    stddev_samp(amount) AS stddev_amount,
    count(*) FILTER (coalesce(venue_name, '') = '') AS blank_venues,
    count(*) - count(payment_method) AS null_methods,
    count(*) - count(customer_id) AS null_customers,
    (20000 * blank_venues + total_rows) // nullif(2 * total_rows, 0) / 100 AS pct_blank_venues,
    (20000 * null_methods + total_rows) // nullif(2 * total_rows, 0) / 100 AS pct_null_methods,
    (20000 * null_customers + total_rows) // nullif(2 * total_rows, 0) / 100 AS pct_null_customers
FROM read_kiosk
