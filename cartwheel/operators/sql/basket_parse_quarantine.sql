-- Bookings whose basket is missing, malformed or has an incomplete item.
WITH {booking_lines},
parsed AS (
    SELECT DISTINCT booking_id FROM lines_ok
),
incomplete AS (
    SELECT DISTINCT booking_id FROM priced_lines
    WHERE product_id IS NULL OR quantity IS NULL OR price IS NULL
)
SELECT DISTINCT booking_id,
       CASE
           WHEN product_metadata IS NULL OR regexp_replace(product_metadata, '\s', '', 'g') = ''
               THEN 'missing'
           WHEN booking_id NOT IN (SELECT booking_id FROM parsed) THEN 'malformed'
           ELSE 'bad_item'
       END AS reason
FROM transactions
WHERE product_metadata IS NULL OR regexp_replace(product_metadata, '\s', '', 'g') = ''
   OR booking_id NOT IN (SELECT booking_id FROM parsed)
   OR booking_id IN (SELECT booking_id FROM incomplete)
