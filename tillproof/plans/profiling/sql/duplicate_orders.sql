SELECT
    order_id,
    count(*) AS duplicate_count,
    count(DISTINCT [order_date, venue, total, customer_id, meal_plan_id]) AS versions
FROM order_rows
GROUP BY order_id
HAVING count(*) > 1
