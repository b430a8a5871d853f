WITH tags AS (
    SELECT location_type, product_id, 'allergen' AS kind, unnest(string_split(allergens, '|')) AS piece FROM products
    UNION ALL
    SELECT location_type, product_id, 'diet', unnest(string_split(dietary_tags, '|')) FROM products
)
SELECT
    location_type,
    kind,
    trim(piece, ' ') AS tag,
    count(DISTINCT product_id) AS product_count,
    100 * count(DISTINCT product_id) / (
        SELECT count(DISTINCT product_id) FROM products WHERE location_type IS NOT DISTINCT FROM tags.location_type
    ) AS pct_of_outlet
FROM tags
WHERE trim(piece, ' ') <> ''
GROUP BY 1, 2, 3
