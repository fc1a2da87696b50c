-- Bookings whose recorded total disagrees with lines plus shipping minus promotion.
WITH {booking_lines},
per_booking AS (
    SELECT booking_id, SUM(revenue) AS revenue, bool_or(revenue IS NULL) AS null_revenue
    FROM priced_lines GROUP BY booking_id
),
bookings AS (
    SELECT DISTINCT booking_id, product_metadata,
           {decimal:total_amount} AS recorded,
           COALESCE({decimal:shipment_fee}, 0.0) AS fee,
           COALESCE({decimal:promo_amount}, 0.0) AS promo
    FROM transactions
),
parsed AS (
    SELECT DISTINCT booking_id FROM lines_arr
    WHERE _a IS NOT NULL
      AND COALESCE(list_bool_and(list_transform(json_extract(_a, '$[*]'),
                                                lambda e: json_type(e) IN ('OBJECT', 'NULL'))),
                   TRUE)
),
checked AS (
    SELECT b.booking_id, b.recorded, COALESCE(p.revenue, 0.0) + b.fee - b.promo AS computed,
           CASE
               WHEN b.recorded IS NULL THEN 'no_total'
               WHEN b.booking_id NOT IN (SELECT booking_id FROM parsed) THEN 'bad_basket'
               WHEN p.null_revenue THEN 'incomplete_lines'
               WHEN abs(b.recorded - (COALESCE(p.revenue, 0.0) + b.fee - b.promo)) > 0.01
                   THEN 'differs'
           END AS reason
    FROM bookings b LEFT JOIN per_booking p USING (booking_id)
)
SELECT booking_id, recorded, computed, reason FROM checked WHERE reason IS NOT NULL
