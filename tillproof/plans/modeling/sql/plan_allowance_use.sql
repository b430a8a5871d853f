WITH weeks AS (
    SELECT
        customer_id, meal_plan_id AS plan_id, order_day - ((isodow(order_day) + 3) % 7)::INT AS week_start,
        count(*) AS meals
    FROM latest_orders
    WHERE customer_id <> '' AND order_day BETWEEN DATE '2025-08-25' AND DATE '2026-02-09'
    GROUP BY ALL
)
SELECT
    customer_id, plan_id, week_start, plan_type, meals,
    (sum(meals) OVER (PARTITION BY customer_id, plan_id, year(week_start) ORDER BY week_start))::BIGINT
        AS meals_to_date,
    CASE plan_type WHEN 'weekly' THEN meals_per_week WHEN 'semester' THEN meals_per_semester END AS allowance,
    coalesce(if(plan_type = 'weekly', meals, meals_to_date) > allowance, false) AS over_allowance
FROM weeks
JOIN meal_plans USING (plan_id)
