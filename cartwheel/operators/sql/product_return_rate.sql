-- Units sold and sent back per product; a return is matched if its booking has a line of the product.
WITH {booking_lines},
sold AS (
    SELECT product_id, SUM(quantity) AS units FROM priced_lines WHERE product_id IS NOT NULL GROUP BY product_id
),
sent_back AS (
    SELECT r.product_id, r.quantity,
           EXISTS (SELECT 1 FROM priced_lines l
                   WHERE l.booking_id = r.booking_id AND l.product_id = r.product_id) AS matched
    FROM (SELECT DISTINCT * FROM returns) r WHERE r.product_id IS NOT NULL
),
returned AS (
    SELECT product_id, SUM(quantity) FILTER (matched) AS matched, SUM(quantity) FILTER (NOT matched) AS unmatched
    FROM sent_back GROUP BY product_id
)
SELECT CAST(COALESCE(s.product_id, r.product_id) AS BIGINT) AS product_id,
       CAST(COALESCE(units, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(matched, 0) AS BIGINT) AS units_returned,
       CAST(COALESCE(unmatched, 0) AS BIGINT) AS unmatched_units,
       CASE WHEN units > 0 THEN CAST(COALESCE(matched, 0) AS DOUBLE) / CAST(units AS DOUBLE) END AS return_rate
FROM sold s FULL JOIN returned r ON s.product_id = r.product_id
