-- Distinct events per UTC hour and event name.
WITH {click_events}
SELECT date_trunc('hour', timezone('UTC', event_at)) AS hour, name AS event_name, COUNT(*) AS events
FROM click_events WHERE event_at IS NOT NULL GROUP BY 1, 2
