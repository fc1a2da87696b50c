-- One row per click event.
SELECT DISTINCT * FROM click_stream
