-- Sessions that added to cart but never booked.
WITH {click_events},
marked AS (
    SELECT *, CASE WHEN json_valid(event_metadata) AND json_type(event_metadata::JSON) = 'OBJECT'
                    AND json_type(event_metadata::JSON, '$.product_id') IN ('BIGINT', 'UBIGINT')
                    AND TRY_CAST(json_extract_string(event_metadata, '$.product_id') AS HUGEINT)
                        BETWEEN -2147483648 AND 2147483647
                   THEN CAST(json_extract_string(event_metadata, '$.product_id') AS INTEGER)
              END AS product_id
    FROM click_events
)
SELECT session_id, COUNT(*) FILTER (WHERE name = 'ADD_TO_CART') AS cart_adds,
       MAX(event_at) FILTER (WHERE name = 'ADD_TO_CART') AS last_cart_time,
       COUNT(DISTINCT product_id) FILTER (WHERE name = 'ADD_TO_CART') AS products
FROM marked GROUP BY session_id
HAVING COUNT(*) FILTER (WHERE name = 'ADD_TO_CART') > 0
   AND COUNT(*) FILTER (WHERE name = 'BOOKING') = 0
