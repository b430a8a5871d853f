-- The raw swipe lines with their day and count.
SELECT
    *,
    CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d') AND report_date >= '0001'
        THEN try_cast(report_date AS DATE) END AS swipe_day,
    CASE WHEN regexp_full_match(swipes, ' *[+-]?0*[0-9]{1,12} *') THEN trim(swipes)::BIGINT END AS swipe_count
FROM hall_swipes
