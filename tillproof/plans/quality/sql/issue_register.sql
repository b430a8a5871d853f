WITH issues AS (
    SELECT
        feed,
        count(*) AS n,
        unnest([
            ('blank_id', 1, count(*) FILTER (blank_id)),
            ('repeated_id', 1, count(*) FILTER (NOT blank_id) - count(DISTINCT id) FILTER (NOT blank_id)),
            ('unreadable_day', 2, count(*) - count(day)),
            ('unreadable_value', 2, count(*) - count(value)),
            ('not_in_master', 3, count(*) FILTER (NOT in_master)),
            ('negative_value', 4, count(*) FILTER (value < 0)),
            ('implausible_day', 4, count(*) FILTER (day NOT BETWEEN DATE '2020-01-01' AND DATE '2026-02-10'))
        ]) AS found
    FROM feed_readings
    GROUP BY feed
)
SELECT
    feed,
    found[1] AS issue,
    ['Critical', 'High', 'Medium', 'Low'][found[2]] AS severity,
    found[3] AS affected_rows,
    100 * found[3] / n AS affected_pct,
    (row_number() OVER (ORDER BY found[2], found[3] DESC, feed, found[1]))::INT AS priority
FROM issues
WHERE found[3] > 0
