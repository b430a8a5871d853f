SELECT
    location_id,
    location_name,
    count(*) FILTER (meal_plan_id <> '') AS violations,
    count(DISTINCT customer_id) FILTER (meal_plan_id <> '' AND customer_id <> '') AS customers,
    (sum(money) FILTER (meal_plan_id <> ''))::DECIMAL(28, 2) AS amount,
    100 * violations / count(*) AS violation_pct
FROM latest_orders
JOIN venue_locations USING (venue_key)
JOIN locations USING (location_id)
WHERE NOT accepts_meal_plan
GROUP BY location_id, location_name
HAVING violations > 0
