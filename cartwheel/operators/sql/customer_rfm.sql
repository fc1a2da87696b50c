-- Recency (days before 2025-06-01), frequency and monetary value per customer.
WITH {booking_lines},
per_booking AS (
    SELECT booking_id, SUM(revenue) AS revenue FROM priced_lines GROUP BY booking_id
),
bookings AS (
    SELECT DISTINCT booking_id, customer_id, {instant:created_at} AS ordered_at FROM transactions
)
SELECT customer_id,
       (epoch_us(TIMESTAMPTZ '2025-06-01 00:00:00+00') - epoch_us(MAX(ordered_at))) / 86400000000.0
           AS recency_days,
       COUNT(*) AS frequency, COALESCE(SUM(p.revenue), 0.0) AS monetary
FROM bookings b LEFT JOIN per_booking p USING (booking_id)
WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
GROUP BY customer_id
