SELECT
    expected_day,
    if(count(swipe_day) > 0, 'PRESENT', 'MISSING') AS status,
    count(DISTINCT site_id) AS sites_reporting,
    100 * sum((count(swipe_day) > 0)::INT) OVER () / 7 AS completeness_pct
FROM (SELECT DATE '2026-02-03' + unnest(range(7))::INT AS expected_day)
LEFT JOIN read_swipes ON swipe_day = expected_day
GROUP BY expected_day
