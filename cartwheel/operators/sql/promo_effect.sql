-- Baskets with versus without a promotion code, per payment method.
WITH {booking_lines},
per_booking AS (
    SELECT booking_id, SUM(revenue) AS revenue, COUNT(*) AS items
    FROM priced_lines GROUP BY booking_id
),
bookings AS (
    SELECT DISTINCT booking_id,
           lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) AS payment_method,
           COALESCE(upper(regexp_replace(promo_code, '^\s+|\s+$', '', 'g')) <> '', FALSE)
               AS with_promo,
           {decimal:promo_amount} AS discount
    FROM transactions
)
SELECT payment_method, with_promo, COUNT(*) AS orders, AVG(p.revenue) AS avg_basket_revenue,
       AVG(COALESCE(p.items, 0)) AS avg_items, AVG(discount) AS avg_discount
FROM bookings b LEFT JOIN per_booking p USING (booking_id)
GROUP BY payment_method, with_promo
