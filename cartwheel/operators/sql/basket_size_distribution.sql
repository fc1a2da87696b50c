-- Distinct bookings per number of basket lines (0 for bad or empty baskets).
WITH {booking_lines},
sizes AS (
    SELECT b.booking_id, COUNT(l.booking_id) AS items
    FROM (SELECT DISTINCT booking_id FROM transactions) b
    LEFT JOIN priced_lines l ON l.booking_id = b.booking_id
    GROUP BY b.booking_id
)
SELECT CAST(items AS INTEGER) AS items, COUNT(*) AS baskets FROM sizes GROUP BY items
