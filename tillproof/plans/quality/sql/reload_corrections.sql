WITH versions AS (
    SELECT 'orders' AS feed,
        list({'day': timezone('UTC', loaded_at)::DATE, 'value': amount}
            ORDER BY loaded_at, order_date NULLS FIRST, venue NULLS FIRST, total NULLS FIRST) AS loads
    FROM read_orders WHERE order_id <> '' GROUP BY order_id
    UNION ALL
    SELECT 'kiosk',
        list({'day': timezone('UTC', loaded_at)::DATE, 'value': amount}
            ORDER BY loaded_at, txn_time NULLS FIRST, kiosk_id NULLS FIRST, venue_name NULLS FIRST, total NULLS FIRST)
    FROM read_kiosk WHERE transaction_id <> '' GROUP BY transaction_id
    UNION ALL
    SELECT 'swipes',
        list({'day': timezone('UTC', loaded_at)::DATE, 'value': swipe_count::DOUBLE}
            ORDER BY loaded_at, plan_name NULLS FIRST, swipes NULLS FIRST)
    FROM read_swipes WHERE report_date <> '' AND plan_id <> '' GROUP BY site_id, report_date, plan_id
)
SELECT
    feed,
    (loads[-1].day - loads[1].day)::INT AS days_later,
    count(*) AS repeated_ids,
    count(*) FILTER (loads[-1].value IS DISTINCT FROM loads[1].value) AS corrected_ids,
    sum(coalesce(loads[-1].value, 0) - coalesce(loads[1].value, 0)) AS net_change
FROM versions
WHERE len(loads) > 1
GROUP BY ALL
