SELECT
    feed,
    count(blank_id) AS total_rows,
    count(DISTINCT id) AS distinct_keys,
    (20000 * count(*) FILTER (NOT blank_id) + total_rows) // nullif(2 * total_rows, 0) / 100 AS completeness_score,
    (20000 * distinct_keys + total_rows) // nullif(2 * total_rows, 0) / 100 AS uniqueness_score,
    count(id) - distinct_keys AS surplus_rows,
    (20000 * surplus_rows + count(id)) // nullif(2 * count(id), 0) / 100 AS duplicate_pct
FROM (SELECT unnest(['orders', 'kiosk', 'payments']) AS feed)
LEFT JOIN feed_readings USING (feed)
GROUP BY feed
