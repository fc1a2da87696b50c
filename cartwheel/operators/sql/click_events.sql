-- Distinct click events with trimmed upper-case name and source, and the instant.
click_events AS (
    SELECT DISTINCT event_id, session_id,
           upper(regexp_replace(event_name, '^\s+|\s+$', '', 'g')) AS name,
           upper(regexp_replace(traffic_source, '^\s+|\s+$', '', 'g')) AS source,
           {instant:event_time} AS event_at,
           event_metadata
    FROM click_stream
),
session_source AS (
    SELECT session_id, source AS traffic_source FROM (
        SELECT session_id, source,
               row_number() OVER (PARTITION BY session_id ORDER BY COUNT(*) DESC, source ASC) AS r
        FROM click_events WHERE source IS NOT NULL GROUP BY session_id, source
    ) WHERE r = 1
)
