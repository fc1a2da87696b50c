-- How often one event name directly follows another within a session.
WITH {click_events},
ordered AS (
    SELECT name AS from_event,
           lead(name) OVER (PARTITION BY session_id ORDER BY event_at, event_id) AS to_event
    FROM click_events WHERE event_at IS NOT NULL
)
SELECT from_event, to_event, COUNT(*) AS transitions
FROM ordered WHERE to_event IS NOT NULL GROUP BY 1, 2
