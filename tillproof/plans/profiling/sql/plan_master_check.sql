SELECT
    plan_id,
    count(*) AS records,
    if(plan_id IN (SELECT plan_id FROM meal_plans), 'IN MASTER', 'NOT IN MASTER') AS in_master
FROM hall_swipes
GROUP BY plan_id
