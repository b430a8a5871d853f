-- The raw orders with their day, amount and venue key.
SELECT
    * EXCLUDE (plain, parsed, candidate),
    CASE WHEN year(parsed) > 0 THEN parsed END AS order_day,
    CASE WHEN abs(candidate) < 1e12 THEN candidate END AS amount,
    CASE WHEN abs(candidate) < 1e12 THEN try_cast(trim(plain) AS DECIMAL(18, 2)) END AS money,
    lower(replace(replace(replace(venue, '@', ''), ' ', ''), 'é', 'e')) AS venue_key
FROM (
    SELECT
        *,
        replace(replace(total, '$', ''), ',', '') AS plain,
        CASE WHEN regexp_full_match(plain, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(plain AS DOUBLE) END AS candidate,
        CASE
            WHEN regexp_full_match(order_date, '\d\d/\d\d/\d{4}') THEN try_strptime(order_date, '%m/%d/%Y')
            WHEN regexp_full_match(order_date, '\d\d-\d\d-\d{4}') THEN try_strptime(order_date, '%m-%d-%Y')
            WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') THEN try_strptime(order_date, '%Y-%m-%d')
        END::DATE AS parsed
    FROM order_rows
)
