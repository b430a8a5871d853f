SELECT
    plan_id,
    plan_name,
    sum(swipe_count)::BIGINT AS total_swipes,
    count(*) AS days_recorded,
    sign(total_swipes) * ((200 * abs(total_swipes) + count(swipe_count)) // nullif(2 * count(swipe_count), 0)) / 100
        AS avg_swipes_per_day
FROM read_swipes
GROUP BY plan_id, plan_name
