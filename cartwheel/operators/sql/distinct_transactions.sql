-- One row per booking.
SELECT DISTINCT * FROM transactions
