SELECT
    date_trunc('hour', timezone('UTC', loaded_at)) AS load_hour,
    count(*) AS row_count,
    count(*) FILTER (coalesce(transaction_id, '') = '') AS blank_ids,
    count(*) FILTER (coalesce(venue_name, '') = '') AS blank_venues,
    count(*) - count(sold_at) AS unreadable_times,
    count(*) - count(amount) AS unreadable_amounts,
    count(*) - count(location_id) AS unmapped,
    count(*) FILTER (coalesce(transaction_id, '') = '' OR sold_at IS NULL OR amount IS NULL OR location_id IS NULL)
        AS faulty_rows,
    20 * faulty_rows > row_count AS alert
FROM read_kiosk
LEFT JOIN locations ON location_id = kiosk_id
GROUP BY 1
