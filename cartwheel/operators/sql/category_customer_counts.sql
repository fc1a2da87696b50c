-- Distinct customers per category label pair over distinct bookings.
WITH {booking_lines}, {product_dim}
SELECT d.cat_level1, d.cat_level2, COUNT(DISTINCT l.customer_id) AS customers
FROM priced_lines l LEFT JOIN product_dim d ON l.product_id = d.product_id
GROUP BY d.cat_level1, d.cat_level2
