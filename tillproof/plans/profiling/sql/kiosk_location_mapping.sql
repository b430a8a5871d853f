SELECT
    kiosk_id,
    count(*) AS transaction_count,
    if(kiosk_id IN (SELECT location_id FROM locations), 'MAPPED', 'UNMAPPED') AS mapping_status
FROM kiosk_txns
GROUP BY kiosk_id
