WITH feeds AS (
    SELECT
        feed,
        nullif(count(blank_id), 0) AS n,
        [
            100 * count(*) FILTER (NOT blank_id) / n,
            100 * count(DISTINCT id) / n,
            100 * count(*) FILTER (day IS NOT NULL AND value IS NOT NULL) / n,
            100 * count(*) FILTER (in_master) / n,
            100 * count(*) FILTER (
                day BETWEEN DATE '2020-01-01' AND DATE '2026-02-10'
                AND value >= 0 AND (feed = 'swipes' OR value <= 1000)
            ) / n,
            greatest(0, 100 - 10 * (DATE '2026-02-10' - max(day) FILTER (day <= DATE '2026-02-10')))
        ] AS scores
    FROM (SELECT unnest(['orders', 'kiosk', 'payments', 'swipes']) AS feed)
    LEFT JOIN feed_readings USING (feed)
    GROUP BY feed
), long AS (
    SELECT
        feed,
        unnest(['completeness', 'uniqueness', 'validity', 'consistency', 'accuracy', 'timeliness', 'overall'])
            AS dimension,
        unnest(list_append(scores, list_avg(scores))) AS score
    FROM feeds
)
SELECT dimension, round(COLUMNS(* EXCLUDE (dimension))::DECIMAL(18, 9), 2)::DOUBLE
FROM (
    SELECT
        dimension,
        max(score) FILTER (feed = 'orders') AS orders,
        max(score) FILTER (feed = 'kiosk') AS kiosk,
        max(score) FILTER (feed = 'payments') AS payments,
        max(score) FILTER (feed = 'swipes') AS swipes,
        avg(score) AS overall
    FROM long
    GROUP BY dimension
)
