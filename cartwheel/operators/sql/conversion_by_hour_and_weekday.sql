-- Sessions and booked sessions per ISO weekday and UTC hour of the first click.
WITH {click_events},
per_session AS (
    SELECT session_id, MIN(event_at) AS first_click,
           MAX(CASE WHEN name = 'BOOKING' THEN 1 ELSE 0 END) AS booked
    FROM click_events GROUP BY session_id
)
SELECT CAST(isodow(timezone('UTC', first_click)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', first_click)) AS INTEGER) AS hour,
       COUNT(*) AS sessions, SUM(booked) AS booked_sessions, SUM(booked) / COUNT(*) AS booking_rate
FROM per_session WHERE first_click IS NOT NULL
GROUP BY 1, 2
