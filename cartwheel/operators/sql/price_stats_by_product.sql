-- Selling price range and mean per product over distinct bookings.
WITH {booking_lines}
SELECT product_id, COUNT(*) AS lines, MIN(price) AS min_price, MAX(price) AS max_price,
       AVG(price) AS avg_price
FROM priced_lines WHERE product_id IS NOT NULL GROUP BY product_id
