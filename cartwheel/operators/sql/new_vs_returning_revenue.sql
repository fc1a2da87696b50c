-- Daily orders and revenue from first bookings versus repeat bookings.
WITH {booking_lines},
per_booking AS (
    SELECT booking_id, SUM(revenue) AS revenue FROM priced_lines GROUP BY booking_id
),
bookings AS (
    SELECT DISTINCT booking_id, customer_id, {instant:created_at} AS ordered_at FROM transactions
),
timed AS (
    SELECT b.*, COALESCE(p.revenue, 0.0) AS revenue,
           b.ordered_at = MIN(b.ordered_at) OVER (PARTITION BY b.customer_id) AS is_new
    FROM bookings b LEFT JOIN per_booking p USING (booking_id)
    WHERE b.customer_id IS NOT NULL AND b.ordered_at IS NOT NULL
)
SELECT CAST(timezone('UTC', ordered_at) AS DATE) AS day,
       COUNT(*) FILTER (WHERE is_new) AS new_orders,
       COALESCE(SUM(revenue) FILTER (WHERE is_new), 0.0) AS new_revenue,
       COUNT(*) FILTER (WHERE NOT is_new) AS returning_orders,
       COALESCE(SUM(revenue) FILTER (WHERE NOT is_new), 0.0) AS returning_revenue
FROM timed GROUP BY 1
