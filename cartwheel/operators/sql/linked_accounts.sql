-- Accounts connected by links; a link is two or more sessions with bookings by both.
WITH RECURSIVE booked AS (
    SELECT DISTINCT customer_id AS a, session_id AS s FROM transactions WHERE customer_id IS NOT NULL AND session_id IS NOT NULL
),
links AS (
    SELECT x.a, y.a AS b FROM booked x JOIN booked y ON x.s = y.s AND x.a <> y.a GROUP BY ALL HAVING COUNT(*) >= 2
),
reached(a, b) AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
),
groups AS (
    SELECT a, MIN(b) AS group_id, COUNT(*) AS group_size FROM reached GROUP BY a
)
SELECT g.a AS customer_id, g.group_id, g.group_size, COUNT(*) AS links FROM groups g JOIN links l ON g.a = l.a GROUP BY ALL
