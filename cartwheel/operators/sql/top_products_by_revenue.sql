-- The 20 best-selling products by revenue over distinct bookings.
WITH {booking_lines}
SELECT product_id, SUM(quantity) AS units, SUM(revenue) AS revenue
FROM priced_lines WHERE product_id IS NOT NULL GROUP BY product_id
ORDER BY revenue DESC NULLS LAST, product_id ASC LIMIT 20
