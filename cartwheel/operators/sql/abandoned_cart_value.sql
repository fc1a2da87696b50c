-- Per UTC day: cart adds and their value in sessions that never booked.
WITH {click_events},
booked AS (SELECT DISTINCT session_id FROM click_events WHERE name = 'BOOKING'),
adds AS (
    SELECT session_id, CAST(timezone('UTC', event_at) AS DATE) AS day,
           CASE WHEN json_valid(event_metadata) AND json_type(event_metadata::JSON) = 'OBJECT'
                 AND json_type(event_metadata::JSON, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND json_type(event_metadata::JSON, '$.item_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(event_metadata, '$.quantity') AS DOUBLE)
                     * CAST(json_extract_string(event_metadata, '$.item_price') AS DOUBLE)
           END AS value
    FROM click_events WHERE name = 'ADD_TO_CART'
)
SELECT day, COUNT(*) AS cart_adds, COUNT(DISTINCT session_id) AS sessions,
       COALESCE(SUM(value), 0.0) AS value
FROM adds WHERE session_id NOT IN (SELECT session_id FROM booked)
GROUP BY day
