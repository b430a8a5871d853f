SELECT
    feed,
    site_id,
    file_name,
    count(*) AS deliveries,
    count(DISTINCT [content]) AS versions,
    timezone('UTC', min(arrived_at)) AS first_arrived_at,
    timezone('UTC', max(arrived_at)) AS last_arrived_at
FROM landed_files
GROUP BY feed, site_id, file_name
HAVING count(*) > 1
