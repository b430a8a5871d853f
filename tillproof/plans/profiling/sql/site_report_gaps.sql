WITH reported AS (
    SELECT DISTINCT site_id, swipe_day FROM read_swipes WHERE swipe_day BETWEEN DATE '2025-08-25' AND DATE '2026-02-09'
), missing AS (
    SELECT site_id, min(swipe_day) + unnest(range(DATE '2026-02-10' - min(swipe_day)))::INT AS day
    FROM reported
    GROUP BY site_id
    EXCEPT
    SELECT * FROM reported
)
SELECT
    site_id,
    min(day) AS gap_start,
    max(day) AS gap_end,
    count(*)::INT AS missing_days,
    max(day) = DATE '2026-02-09' AS still_open
FROM (SELECT *, day - (row_number() OVER (PARTITION BY site_id ORDER BY day))::INT AS run FROM missing)
GROUP BY site_id, run
