WITH checked AS (
    SELECT
        *,
        len([cell FOR cell IN [order_id, order_date, venue, total] IF cell <> '']) AS critical,
        len([cell FOR cell IN [customer_id, meal_plan_id] IF cell <> '']) AS optional,
        venue IN (SELECT location_name FROM locations)
            AND (coalesce(meal_plan_id, '') = '' OR meal_plan_id IN (SELECT plan_id FROM meal_plans)) AS linked
    FROM read_orders
), formats AS (
    SELECT count(*) AS n FROM checked WHERE order_day IS NOT NULL GROUP BY regexp_replace(order_date, '\d', '9', 'g')
), standards AS (
    SELECT max(n) AS n
    FROM (SELECT venue_key, count(*) AS n FROM checked WHERE venue <> '' GROUP BY venue_key, venue)
    GROUP BY venue_key
), shares (metric, part, whole) AS (
    SELECT 'critical_complete', sum(critical), 4 * count(*) FROM checked
    UNION ALL SELECT 'optional_complete', sum(optional), 2 * count(*) FROM checked
    UNION ALL SELECT 'overall_complete', sum(critical + optional), 6 * count(*) FROM checked
    UNION ALL
    SELECT 'format_compliance', count(*) FILTER (order_day IS NOT NULL AND amount IS NOT NULL), count(*) FROM checked
    UNION ALL
    SELECT
        'rule_compliance',
        count(*) FILTER (order_day BETWEEN DATE '2020-01-01' AND DATE '2026-02-10' AND amount BETWEEN 0 AND 1000),
        count(*)
    FROM checked
    UNION ALL SELECT 'referential_integrity', count(*) FILTER (linked), count(*) FROM checked
    UNION ALL SELECT 'format_consistency', (SELECT coalesce(max(n), 0) FROM formats), count(*) FROM checked
    UNION ALL SELECT 'naming_consistency', (SELECT coalesce(sum(n), 0) FROM standards), count(*) FROM checked
    UNION ALL
    SELECT
        'cross_source_consistency',
        count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM order_rows)),
        count(DISTINCT order_id)
    FROM read_payments
)
SELECT metric, 100 * part / nullif(whole, 0) AS pct FROM shares
