WITH links AS (
    SELECT 'order_venue' AS link, coalesce(venue, '') AS value, venue IN (SELECT location_name FROM locations) AS found
    FROM order_rows
    UNION ALL
    SELECT 'order_plan', coalesce(meal_plan_id, ''), meal_plan_id IN (SELECT plan_id FROM meal_plans) FROM order_rows
    UNION ALL
    SELECT 'kiosk_location', coalesce(kiosk_id, ''), kiosk_id IN (SELECT location_id FROM locations) FROM kiosk_txns
    UNION ALL
    SELECT 'payment_location', coalesce(location_id, ''), location_id IN (SELECT location_id FROM locations)
    FROM read_payments
    UNION ALL
    SELECT 'swipe_plan', coalesce(plan_id, ''), plan_id IN (SELECT plan_id FROM meal_plans) FROM hall_swipes
)
SELECT
    link,
    count(value) AS total_rows,
    count(*) FILTER (value = '') AS blank_rows,
    count(*) FILTER (value <> '' AND found) AS matched_rows,
    count(DISTINCT value) FILTER (value <> '' AND found IS NOT TRUE) AS unmatched_values,
    100 * matched_rows / nullif(total_rows, 0) AS match_pct
FROM (SELECT unnest(['order_venue', 'order_plan', 'kiosk_location', 'payment_location', 'swipe_plan']) AS link)
LEFT JOIN links USING (link)
GROUP BY link
