WITH days AS (
    SELECT
        feed,
        day AS data_day,
        count(*) AS row_count,
        count(*) FILTER (blank_id) AS blank_ids,
        count(*) FILTER (NOT blank_id) - count(DISTINCT id) FILTER (NOT blank_id) AS surplus_rows,
        count(*) - count(value) AS unreadable_values,
        count(*) FILTER (NOT in_master) AS not_in_master,
        100 * count(*) FILTER (NOT blank_id AND value IS NOT NULL AND in_master) / count(*) AS clean_pct
    FROM feed_readings
    GROUP BY feed, day
)
SELECT days.*, 100 * (days.row_count - earlier.row_count) / earlier.row_count AS week_change_pct
FROM days
LEFT JOIN days AS earlier ON earlier.feed = days.feed AND earlier.data_day = days.data_day - 7
