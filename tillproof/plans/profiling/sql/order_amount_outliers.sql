WITH placed AS (
    SELECT order_id, venue, money, row_number() OVER (ORDER BY money) AS place, count(*) OVER () AS n
    FROM read_orders
    WHERE money IS NOT NULL
), fenced AS (
    SELECT
        *,
        max(CASE WHEN place = (n + 3) // 4 THEN money END) OVER ()::DECIMAL(28, 2) AS q1,
        max(CASE WHEN place = (3 * n + 3) // 4 THEN money END) OVER ()::DECIMAL(28, 2) AS q3,
        (q1 - 1.5 * (q3 - q1))::DECIMAL(19, 3) AS lower_fence,
        (q3 + 1.5 * (q3 - q1))::DECIMAL(19, 3) AS upper_fence
    FROM placed
)
SELECT order_id, venue, money AS amount, if(money < lower_fence, 'low', 'high') AS side, lower_fence, upper_fence
FROM fenced
WHERE money NOT BETWEEN lower_fence AND upper_fence
