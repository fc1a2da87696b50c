-- Sessions per traffic source that viewed a product, added to cart and booked.
WITH {click_events},
per_session AS (
    SELECT session_id, bool_or(name = 'ITEM_DETAIL') AS viewed,
           bool_or(name = 'ADD_TO_CART') AS carted, bool_or(name = 'BOOKING') AS booked
    FROM click_events GROUP BY session_id
)
SELECT s.traffic_source, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE viewed) AS viewed, COUNT(*) FILTER (WHERE carted) AS carted,
       COUNT(*) FILTER (WHERE booked) AS booked
FROM per_session p LEFT JOIN session_source s USING (session_id)
GROUP BY s.traffic_source
