-- Sessions with more than 100 distinct events.
WITH {click_events}
SELECT session_id, COUNT(*) AS events, MIN(event_at) AS first_event_time, MAX(event_at) AS last_event_time,
       COUNT(DISTINCT date_trunc('hour', timezone('UTC', event_at))) AS active_hours
FROM click_events GROUP BY session_id HAVING COUNT(*) > 100
