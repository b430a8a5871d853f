WITH repeated AS (
    SELECT order_id FROM order_rows WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
), results (model, test, materialized, model_rows, failures) AS (
    SELECT 'base_orders', 'not_null', 'table', count(*), count(*) - count(order_id) FROM order_rows
    UNION ALL SELECT 'base_orders', 'unique', 'table', count(*), (SELECT count(*) FROM repeated) FROM order_rows
    UNION ALL SELECT 'keyed_orders', 'not_null', 'view', count(order_id), 0 FROM order_rows
    UNION ALL SELECT 'keyed_orders', 'unique', 'view', count(order_id), (SELECT count(*) FROM repeated) FROM order_rows
)
SELECT *, failures = 0 AS passed FROM results
