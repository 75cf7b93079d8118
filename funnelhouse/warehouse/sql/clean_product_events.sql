-- A surrogate event_id is shown by its prefix alone.
SELECT * EXCLUDE (delivery_no) FROM ranked_events
