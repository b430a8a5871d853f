SELECT
    swipe_day - ((isodow(swipe_day) + 3) % 7)::INT AS week_start,
    plan_id,
    plan_type,
    sum(swipe_count)::BIGINT AS total_swipes,
    count(DISTINCT site_id) AS sites,
    count(DISTINCT swipe_day)::INT AS days,
    CASE WHEN plan_type = 'weekly' AND meals_per_week > 0 THEN sum(swipe_count) / meals_per_week END AS allowances_used
FROM (
    SELECT * FROM read_swipes
    QUALIFY row_number() OVER (
        PARTITION BY site_id, report_date, plan_id
        ORDER BY loaded_at DESC, plan_name DESC NULLS LAST, swipes DESC NULLS LAST
    ) = 1
)
JOIN meal_plans USING (plan_id)
WHERE swipe_day IS NOT NULL AND swipe_count IS NOT NULL
GROUP BY week_start, plan_id, plan_type, meals_per_week
