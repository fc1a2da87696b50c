-- Orders, units and revenue per UTC day over distinct bookings with a readable time.
WITH {booking_lines},
per_booking AS (
    SELECT booking_id, SUM(quantity) AS units, SUM(revenue) AS revenue
    FROM priced_lines GROUP BY booking_id
),
bookings AS (
    SELECT DISTINCT booking_id, CAST(timezone('UTC', {instant:created_at}) AS DATE) AS day
    FROM transactions
)
SELECT b.day, COUNT(*) AS orders, CAST(COALESCE(SUM(p.units), 0) AS BIGINT) AS units,
       COALESCE(SUM(p.revenue), 0.0) AS revenue
FROM bookings b LEFT JOIN per_booking p USING (booking_id)
WHERE b.day IS NOT NULL
GROUP BY b.day
