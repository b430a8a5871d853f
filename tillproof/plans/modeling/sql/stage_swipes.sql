SELECT
    site_id,
    swipe_day,
    trim(lines.plan_id, ' ') AS plan_id,
    swipe_count AS swipes,
    if(plans.plan_id IS NULL, lines.plan_name, plans.plan_name) AS plan_name,
    plan_type,
    plans.plan_id IS NOT NULL AS in_master,
    count(*) OVER (PARTITION BY site_id, swipe_day, trim(lines.plan_id, ' ')) AS copies
FROM read_swipes AS lines
LEFT JOIN meal_plans AS plans ON plans.plan_id = trim(lines.plan_id, ' ')
WHERE trim(lines.plan_id, ' ') <> '' AND lines.plan_id NOT ILIKE '%total%' AND swipe_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, swipe_day, trim(lines.plan_id, ' ')
    ORDER BY loaded_at DESC, lines.plan_id DESC, lines.plan_name DESC NULLS LAST, lines.swipes DESC NULLS LAST
) = 1
