-- Orders and revenue per trimmed, lower-cased payment method and status.
WITH {booking_lines},
per_booking AS (
    SELECT booking_id, SUM(revenue) AS revenue FROM priced_lines GROUP BY booking_id
),
bookings AS (
    SELECT DISTINCT booking_id,
           lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) AS payment_method,
           lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) AS payment_status
    FROM transactions
)
SELECT payment_method, payment_status, COUNT(*) AS orders, COALESCE(SUM(p.revenue), 0.0) AS revenue
FROM bookings b LEFT JOIN per_booking p USING (booking_id)
GROUP BY payment_method, payment_status
