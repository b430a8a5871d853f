-- The raw payment events with their time in UTC and the scalar fields of their payload.
SELECT
    event_id, event_type, created, payload,
    CASE WHEN created BETWEEN 0 AND 253402300799 THEN make_timestamp(created * 1000000) END AS event_time,
    fields[1] AS amount_text,
    CASE WHEN regexp_full_match(fields[1], ' *[+-]?0*[0-9]{1,12} *') THEN trim(fields[1])::BIGINT END AS cents,
    fields[2] AS order_id,
    fields[3] AS location_id,
    fields[4] AS customer_id
FROM (
    SELECT
        *,
        [
            CASE WHEN json_type(found) NOT IN ('OBJECT', 'ARRAY') THEN found ->> '$' END
            FOR found IN json_extract(
                CASE WHEN json_valid(payload) THEN payload END,
                [
                    '$.object.amount',
                    '$.object.metadata.order_id',
                    '$.object.metadata.location_id',
                    '$.object.metadata.customer_id'
                ]
            )
        ] AS fields
    FROM payment_events
)
