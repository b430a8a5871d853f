-- The last loaded row of each kiosk transaction id.
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM read_kiosk
WHERE transaction_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY loaded_at DESC, txn_time DESC NULLS LAST, kiosk_id DESC NULLS LAST, venue_name DESC NULLS LAST,
        total DESC NULLS LAST
) = 1
