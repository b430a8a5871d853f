SELECT
    venue,
    count(*) AS order_count,
    if(venue IN (SELECT location_name FROM locations), 'IN MASTER', 'NOT IN MASTER') AS in_master
FROM order_rows
GROUP BY venue
