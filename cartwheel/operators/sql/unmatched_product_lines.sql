-- Lines and revenue per basket product id that no catalogue row matches.
WITH {booking_lines}, {product_dim}
SELECT product_id, COUNT(*) AS lines, SUM(revenue) AS revenue
FROM priced_lines l
WHERE NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.product_id = l.product_id)
GROUP BY product_id
