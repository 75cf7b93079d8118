SELECT account_id,
       min(event_timestamp) FILTER (name = 'login') AS first_login_at,
       min(event_timestamp) FILTER (is_core_event = 1) AS first_core_event_at,
       first(name ORDER BY event_timestamp, name)
           FILTER (is_core_event = 1 AND event_timestamp IS NOT NULL) AS first_core_event_name,
       max(event_timestamp) FILTER (is_core_event = 1) AS last_core_event_at,
       max(event_timestamp) AS last_any_event_at,
       bool_or(name = 'create_deal')::INT AS has_created_deal,
       bool_or(name = 'log_activity')::INT AS has_logged_activity,
       bool_or(name = 'move_deal_stage')::INT AS has_moved_stage,
       bool_or(name = 'enable_automation')::INT AS has_enabled_automation,
       bool_or(name = 'view_dashboard')::INT AS has_viewed_dashboard,
       bool_or(name = 'invite_user')::INT AS has_invited_user
FROM (SELECT *, coalesce(event_name_canonical, '') AS name FROM clean_product_events)
WHERE account_id IS NOT NULL GROUP BY ALL
