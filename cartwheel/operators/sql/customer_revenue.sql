-- Orders, units, revenue and first/last order instant per customer.
WITH {booking_lines},
per_booking AS (
    SELECT booking_id, SUM(quantity) AS units, SUM(revenue) AS revenue
    FROM priced_lines GROUP BY booking_id
),
bookings AS (
    SELECT DISTINCT booking_id, customer_id, {instant:created_at} AS ordered_at FROM transactions
)
SELECT customer_id, COUNT(*) AS orders, CAST(COALESCE(SUM(p.units), 0) AS BIGINT) AS units,
       COALESCE(SUM(p.revenue), 0.0) AS revenue, MIN(ordered_at) AS first_order,
       MAX(ordered_at) AS last_order
FROM bookings b LEFT JOIN per_booking p USING (booking_id)
GROUP BY customer_id
