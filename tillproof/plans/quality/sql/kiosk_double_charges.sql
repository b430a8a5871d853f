WITH seconds AS (
    SELECT kiosk_id, money, date_trunc('second', sold_at) AS moment, max(transaction_id) AS last_id, count(*) AS sales
    FROM latest_kiosk
    WHERE kiosk_id <> '' AND money > 0 AND sold_at IS NOT NULL
    GROUP BY ALL
), spaced AS (
    SELECT
        *,
        epoch(moment - lag(moment) OVER (PARTITION BY kiosk_id, money ORDER BY moment))::BIGINT AS pause,
        sum(sales) OVER (PARTITION BY kiosk_id, floor(epoch(moment) / 3600)) AS in_hour,
        sum(sales) OVER (PARTITION BY kiosk_id, money) AS of_amount,
        sum(sales) OVER (PARTITION BY kiosk_id) AS in_all
    FROM seconds
), candidates AS (
    SELECT
        *,
        if(pause <= 120, sales, sales - 1) AS repeats,
        if(pause <= 120, pause, 0) AS seconds_after,
        greatest(in_hour - repeats, 1) / 3600 * greatest(of_amount - repeats, 1) / greatest(in_all - repeats, 1) AS rate
    FROM spaced
)
SELECT
    kiosk_id,
    money AS amount,
    moment AS sold_at,
    last_id AS transaction_id,
    repeats,
    seconds_after,
    (1 - exp(-rate * (seconds_after + 1))) * pow(1 - exp(-rate), repeats - 1) AS chance,
    chance <= 0.0002 AS suspected
FROM candidates
WHERE repeats > 0
