SELECT
    (row_number() OVER (ORDER BY count(*) DESC, order_date NULLS FIRST))::INT AS position,
    order_date,
    count(*) AS frequency,
    CASE
        WHEN contains(order_date, '/') THEN 'MM/DD/YYYY'
        WHEN contains(order_date, '-') AND length(order_date) = 10 THEN 'MM-DD-YYYY'
        ELSE 'YYYY-MM-DD'
    END AS quick_format,
    CASE order_date
        WHEN strftime(min(order_day), '%m/%d/%Y') THEN 'MM/DD/YYYY'
        WHEN strftime(min(order_day), '%m-%d-%Y') THEN 'MM-DD-YYYY'
        WHEN strftime(min(order_day), '%Y-%m-%d') THEN 'YYYY-MM-DD'
        ELSE 'UNREADABLE'
    END AS true_format
FROM read_orders
GROUP BY order_date
QUALIFY position <= 10
