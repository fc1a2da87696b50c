-- Views of products after the latest search before them in the session.
WITH {click_events},
steps AS (
    SELECT *, CASE WHEN json_valid(event_metadata) AND json_type(event_metadata::JSON) = 'OBJECT' THEN event_metadata::JSON END AS j
    FROM click_events WHERE event_at IS NOT NULL
),
carried AS (
    SELECT session_id, name, j,
           last_value(CASE WHEN name = 'SEARCH' THEN {'q': CASE WHEN json_type(j, '$.search_keywords') = 'VARCHAR'
                                                           THEN json_extract_string(j, '$.search_keywords') END} END IGNORE NULLS)
               OVER (PARTITION BY session_id ORDER BY event_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS search
    FROM steps
),
viewed AS (
    SELECT session_id, CAST(json_extract_string(j, '$.product_id') AS INTEGER) AS product_id,
           regexp_replace(regexp_replace(lower(nfc_normalize(search.q)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS keyword
    FROM carried
    WHERE name = 'ITEM_DETAIL' AND json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(j, '$.product_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
)
SELECT keyword, product_id, COUNT(*) AS views, COUNT(DISTINCT session_id) AS sessions
FROM viewed WHERE keyword <> '' GROUP BY ALL
