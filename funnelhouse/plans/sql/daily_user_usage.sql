SELECT user_id, event_date, count(*) FILTER (is_core_event = 1) AS core_value_events,
       count(*) FILTER (is_core_event = 0) AS surface_events, max(is_core_event) AS is_value_active
FROM first_event_deliveries WHERE user_id IS NOT NULL GROUP BY ALL
