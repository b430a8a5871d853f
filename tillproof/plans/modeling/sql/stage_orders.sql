SELECT
    order_id,
    order_day,
    order_day - ((isodow(order_day) + 3) % 7)::INT AS week_start,
    money AS amount,
    location_id,
    nullif(customer_id, '') AS customer_id,
    nullif(meal_plan_id, '') AS meal_plan_id,
    copies,
    coalesce(order_day BETWEEN DATE '2020-01-01' AND DATE '2026-02-10' AND money BETWEEN 0 AND 1000, false) AS is_valid
FROM latest_orders
LEFT JOIN venue_locations USING (venue_key)
