-- Priced order lines, one per basket item, other transaction columns kept.
WITH {order_lines}
SELECT booking_id, created_at, customer_id, session_id, payment_method, payment_status,
       promo_code, promo_amount, shipment_fee, total_amount, product_id, quantity, price, revenue
FROM priced_lines
