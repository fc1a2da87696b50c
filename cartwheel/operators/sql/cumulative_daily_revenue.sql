-- Daily revenue with its running total since the first day.
WITH {booking_lines},
per_booking AS (
    SELECT booking_id, SUM(revenue) AS revenue FROM priced_lines GROUP BY booking_id
),
bookings AS (
    SELECT DISTINCT booking_id, CAST(timezone('UTC', {instant:created_at}) AS DATE) AS day
    FROM transactions
),
daily AS (
    SELECT b.day, COALESCE(SUM(p.revenue), 0.0) AS revenue
    FROM bookings b LEFT JOIN per_booking p USING (booking_id)
    WHERE b.day IS NOT NULL GROUP BY b.day
)
SELECT day, revenue, SUM(revenue) OVER (ORDER BY day) AS running_revenue FROM daily
