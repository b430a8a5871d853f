SELECT
    count(*) AS total_rows,
    count(DISTINCT order_id) AS unique_orders,
    count(DISTINCT venue) AS unique_venues,
    min(order_date) AS min_date_text,
    max(order_date) AS max_date_text,
    min(order_day) AS first_day,
    max(order_day) AS last_day,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    avg(amount) AS avg_amount,
    stddev_samp(amount) AS stddev_amount,
    count(*) FILTER (coalesce(customer_id, '') = '') AS blank_customers,
    count(*) FILTER (coalesce(meal_plan_id, '') = '') AS blank_plans,
    (20000 * blank_customers + total_rows) // nullif(2 * total_rows, 0) / 100 AS pct_blank_customers,
    (20000 * blank_plans + total_rows) // nullif(2 * total_rows, 0) / 100 AS pct_blank_plans
FROM read_orders
