WITH banded AS (
    SELECT
        feed,
        day - ((isodow(day) + 3) % 7)::INT AS week_start,
        len([start FOR start IN [0, 2, 4, 6, 8, 10, 15, 20, 50, 200] IF value >= start]) AS own_band
    FROM feed_readings
    WHERE feed <> 'swipes' AND value IS NOT NULL AND day BETWEEN DATE '2025-08-25' AND DATE '2026-02-09'
), counted AS (
    SELECT feed, week_start, band, count(*) FILTER (band = own_band) AS in_band, count(*) AS amounts
    FROM (SELECT *, unnest(range(11)) AS band FROM banded)
    GROUP BY ALL
), shares AS (
    SELECT
        feed, week_start, amounts,
        coalesce(sum(amounts) OVER earlier, 0)::BIGINT AS earlier_amounts,
        (in_band + 0.5) / (amounts + 5.5) AS share,
        (sum(in_band) OVER earlier + 0.5) / (sum(amounts) OVER earlier + 5.5) AS earlier_share
    FROM counted
    WINDOW earlier AS (PARTITION BY feed, band ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    feed, week_start, amounts, earlier_amounts,
    sum((share - earlier_share) * ln(share / earlier_share)) AS stability_index,
    coalesce(stability_index > 0.1 + 30 * (1 / amounts + 1 / earlier_amounts), false) AS has_drifted
FROM shares
GROUP BY feed, week_start, amounts, earlier_amounts
