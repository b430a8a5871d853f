-- The raw kiosk sales with their amount, and their time in UTC and on the local clock.
SELECT
    * EXCLUDE (parts, candidate),
    try_cast(parts.clock AS TIMESTAMP) - to_minutes(
        coalesce(try_cast(parts.sign || parts.hours AS INT) * 60 + try_cast(parts.sign || parts.minutes AS INT), 0)
    ) AS sold_at,
    timezone('America/Los_Angeles', timezone('UTC', sold_at)) AS local_time,
    CASE WHEN abs(candidate) < 1e12 THEN candidate END AS amount,
    CASE WHEN abs(candidate) < 1e12 THEN try_cast(trim(total) AS DECIMAL(18, 2)) END AS money
FROM (
    SELECT
        *,
        regexp_extract(
            txn_time,
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS parts,
        CASE WHEN regexp_full_match(total, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(total AS DOUBLE) END AS candidate
    FROM kiosk_txns
)
