-- Orders, discount and revenue per trimmed, upper-cased promotion code.
WITH {booking_lines},
per_booking AS (
    SELECT booking_id, SUM(revenue) AS revenue FROM priced_lines GROUP BY booking_id
),
bookings AS (
    SELECT DISTINCT booking_id,
           upper(regexp_replace(promo_code, '^\s+|\s+$', '', 'g')) AS promo_code,
           {decimal:promo_amount} AS discount
    FROM transactions
)
SELECT promo_code, COUNT(*) AS orders, COALESCE(SUM(discount), 0.0) AS discount,
       COALESCE(SUM(p.revenue), 0.0) AS revenue
FROM bookings b LEFT JOIN per_booking p USING (booking_id)
WHERE promo_code IS NOT NULL AND promo_code <> ''
GROUP BY promo_code
