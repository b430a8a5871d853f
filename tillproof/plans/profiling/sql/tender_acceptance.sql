SELECT
    *,
    100 * count(*) FILTER (accepted) OVER peers / count(*) OVER peers AS category_accept_pct
FROM (
    SELECT
        location_id,
        unnest(['meal_plan', 'dining_points', 'convenience_points', 'cash', 'credit']) AS tender,
        category,
        unnest([accepts_meal_plan, accepts_dining_points, accepts_convenience_points, accepts_cash, accepts_credit])
            AS accepted
    FROM locations
)
WINDOW peers AS (PARTITION BY category, tender)
