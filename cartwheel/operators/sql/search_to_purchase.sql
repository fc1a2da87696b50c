-- Sessions per normalised search phrase and the share of them that booked.
WITH {click_events},
phrases AS (
    SELECT DISTINCT session_id,
           regexp_replace(regexp_replace(lower(nfc_normalize(
               json_extract_string(event_metadata, '$.search_keywords'))), '^\s+|\s+$', '', 'g'),
               '\s+', ' ', 'g') AS keyword
    FROM click_events
    WHERE name = 'SEARCH' AND json_valid(event_metadata)
      AND json_type(event_metadata::JSON) = 'OBJECT'
      AND json_type(event_metadata::JSON, '$.search_keywords') = 'VARCHAR'
),
booked AS (
    SELECT session_id, MAX(CASE WHEN name = 'BOOKING' THEN 1 ELSE 0 END) AS booked
    FROM click_events GROUP BY session_id
)
SELECT keyword, COUNT(*) AS sessions, SUM(booked) AS booked_sessions,
       SUM(booked) / COUNT(*) AS booking_rate
FROM phrases JOIN booked USING (session_id)
WHERE keyword IS NOT NULL AND keyword <> ''
GROUP BY keyword
