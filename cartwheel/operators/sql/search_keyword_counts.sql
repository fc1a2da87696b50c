-- Normalised search phrases with search and distinct session counts.
WITH {click_events},
phrases AS (
    SELECT session_id,
           regexp_replace(regexp_replace(lower(nfc_normalize(
               json_extract_string(event_metadata, '$.search_keywords'))), '^\s+|\s+$', '', 'g'),
               '\s+', ' ', 'g') AS keyword
    FROM click_events
    WHERE name = 'SEARCH' AND json_valid(event_metadata)
      AND json_type(event_metadata::JSON) = 'OBJECT'
      AND json_type(event_metadata::JSON, '$.search_keywords') = 'VARCHAR'
)
SELECT keyword, COUNT(*) AS searches, COUNT(DISTINCT session_id) AS sessions
FROM phrases WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY keyword
