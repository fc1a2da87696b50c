-- Shoppers, buyers, orders and revenue per home location; bookings of unknown customers have none.
WITH {booking_lines},
per_booking AS (SELECT booking_id, SUM(revenue) AS revenue FROM priced_lines GROUP BY booking_id),
homes AS (SELECT DISTINCT customer_id, home_location FROM shoppers),
sales AS (
    SELECT h.home_location, COUNT(*) AS orders, SUM(p.revenue) AS revenue
    FROM (SELECT DISTINCT booking_id, customer_id FROM transactions) b
    LEFT JOIN homes h USING (customer_id) LEFT JOIN per_booking p USING (booking_id)
    GROUP BY h.home_location
),
people AS (
    SELECT home_location, COUNT(*) AS shoppers,
           COUNT(*) FILTER (customer_id IN (SELECT customer_id FROM transactions WHERE customer_id IS NOT NULL)) AS buyers
    FROM homes GROUP BY home_location
)
SELECT COALESCE(s.home_location, p.home_location) AS home_location, COALESCE(shoppers, 0) AS shoppers,
       COALESCE(buyers, 0) AS buyers, COALESCE(orders, 0) AS orders, COALESCE(revenue, 0.0) AS revenue
FROM people p FULL JOIN sales s ON s.home_location IS NOT DISTINCT FROM p.home_location
