SELECT
    transaction_id,
    sold_at,
    local_time::DATE AS local_day,
    hour(local_time)::INT AS local_hour,
    money AS amount,
    nullif(kiosk_id, '') AS kiosk_id,
    location_id IS NOT NULL AS is_mapped,
    coalesce(nullif(venue_name, ''), location_name) AS venue_name,
    copies
FROM latest_kiosk
LEFT JOIN locations ON location_id = kiosk_id
