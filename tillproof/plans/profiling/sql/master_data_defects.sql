SELECT table_name, record_id, defect, count(*) AS affected_rows
FROM (
    SELECT 'products' AS table_name, product_id AS record_id, unnest([
        CASE WHEN (SELECT count(*) FROM products WHERE product_id = own.product_id) > 1 THEN 'repeated_id' END,
        CASE WHEN coalesce(product_name, '') = '' THEN 'blank_name' END,
        CASE WHEN base_price IS NULL OR base_price < 0 THEN 'bad_price' END,
        CASE WHEN calories <> '' AND NOT regexp_full_match(calories, ' *(\+?0*[0-9]{1,12}|-0+) *')
            THEN 'bad_calories' END
    ]) AS defect
    FROM products AS own
    UNION ALL
    SELECT 'locations', location_id, unnest([
        CASE WHEN coalesce(location_name, '') = '' THEN 'blank_name' END,
        CASE WHEN location_name <> '' AND (SELECT count(*) FROM locations WHERE location_name = own.location_name) > 1
            THEN 'repeated_name' END,
        CASE WHEN list_count(
            [accepts_meal_plan, accepts_dining_points, accepts_convenience_points, accepts_cash, accepts_credit]
        ) < 5 THEN 'unknown_tender' END
    ])
    FROM locations AS own
)
WHERE defect IS NOT NULL
GROUP BY ALL
