-- Bookings and revenue per traffic source of the booking's session.
WITH {click_events}, {booking_lines},
per_booking AS (
    SELECT booking_id, SUM(revenue) AS revenue FROM priced_lines GROUP BY booking_id
),
bookings AS (SELECT DISTINCT booking_id, session_id FROM transactions)
SELECT s.traffic_source, COUNT(*) AS orders, COALESCE(SUM(p.revenue), 0.0) AS revenue
FROM bookings b LEFT JOIN per_booking p USING (booking_id)
LEFT JOIN session_source s ON b.session_id = s.session_id
GROUP BY s.traffic_source
