-- The last loaded row of each order id.
SELECT *, count(*) OVER (PARTITION BY order_id) AS copies
FROM read_orders
WHERE order_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, order_date DESC NULLS LAST, venue DESC NULLS LAST, total DESC NULLS LAST,
        customer_id DESC NULLS LAST, meal_plan_id DESC NULLS LAST
) = 1
