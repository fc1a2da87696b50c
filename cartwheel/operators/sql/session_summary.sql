-- One summary row per browsing session.
WITH {click_events}
SELECT e.session_id, COUNT(*) AS events, COUNT(event_at) AS timed_events,
       MIN(event_at) AS first_event_time, MAX(event_at) AS last_event_time,
       (epoch_us(MAX(event_at)) - epoch_us(MIN(event_at))) / 1e6 AS duration_seconds,
       COUNT(*) FILTER (WHERE name = 'BOOKING') AS bookings,
       ANY_VALUE(s.traffic_source) AS traffic_source
FROM click_events e LEFT JOIN session_source s USING (session_id)
GROUP BY e.session_id
