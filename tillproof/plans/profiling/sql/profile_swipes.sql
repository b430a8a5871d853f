SELECT
    count(*) AS total_rows,
    count(DISTINCT plan_id) AS unique_plans,
    min(report_date) AS min_date_text,
    max(report_date) AS max_date_text,
    min(swipe_day) AS first_day,
    max(swipe_day) AS last_day,
    sum(swipe_count)::BIGINT AS total_swipes,
    count(*) FILTER (coalesce(report_date, '') = '') AS blank_dates,
    count(*) FILTER (coalesce(plan_id, '') = '') AS blank_plan_ids,
    count(*) FILTER (coalesce(swipes, '') = '') AS blank_swipes
FROM read_swipes
