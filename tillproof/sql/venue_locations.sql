-- The least location that each venue key stands for, by name or by id.
SELECT
    lower(replace(replace(replace(spelling, '@', ''), ' ', ''), 'é', 'e')) AS venue_key,
    min(location_id) AS location_id
FROM (SELECT location_id, unnest([location_name, location_id]) AS spelling FROM locations)
GROUP BY 1
