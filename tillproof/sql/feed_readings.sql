-- Every row of the four feeds as id, day, value and whether its link is in the master.
SELECT 'orders' AS feed, order_id AS id, coalesce(order_id, '') = '' AS blank_id, order_day AS day, amount AS value,
    coalesce(venue IN (SELECT location_name FROM locations), false) AS in_master
FROM read_orders
UNION ALL
SELECT 'kiosk', transaction_id, coalesce(transaction_id, '') = '', sold_at::DATE, amount,
    coalesce(kiosk_id IN (SELECT location_id FROM locations), false)
FROM read_kiosk
UNION ALL
SELECT 'payments', event_id, coalesce(event_id, '') = '', event_time::DATE, cents / 100,
    coalesce(location_id IN (SELECT location_id FROM locations), false)
FROM read_payments
UNION ALL
SELECT 'swipes', site_id || to_json(report_date)::VARCHAR || plan_id,
    coalesce(report_date, '') = '' OR coalesce(plan_id, '') = '', swipe_day, swipe_count,
    coalesce(plan_id IN (SELECT plan_id FROM meal_plans), false)
FROM read_swipes
