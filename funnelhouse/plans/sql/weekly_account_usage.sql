SELECT account_id, date_trunc('week', event_date)::DATE AS week_start,
       count(*) FILTER (is_core_event = 1) AS core_value_events,
       count(*) FILTER (is_core_event = 0) AS surface_events,
       count(DISTINCT event_date) AS active_days, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (is_core_event = 1) AS value_users,
       value_users / nullif(active_users, 0) AS value_user_ratio
FROM first_event_deliveries WHERE account_id IS NOT NULL GROUP BY 1, 2
