WITH history AS (
    SELECT account_id,
           min(event_timestamp) FILTER (event_name_canonical = 'login') AS first_login_at,
           min(event_timestamp) FILTER (is_core_event = 1) AS first_core_event_at,
           first(event_name_canonical ORDER BY event_timestamp, event_name_canonical)
               FILTER (is_core_event = 1 AND event_timestamp IS NOT NULL) AS first_core_event_name,
           max(event_timestamp) FILTER (is_core_event = 1) AS last_core_event_at,
           max(event_timestamp) AS last_any_event_at,
           count(*) AS total_event_count,
           list(DISTINCT event_name_canonical) AS used
    FROM fact_product_events GROUP BY ALL
)
SELECT a.account_id, h.* EXCLUDE (account_id, used),
       list_contains(used, 'create_deal')::INT AS has_created_deal,
       list_contains(used, 'log_activity')::INT AS has_logged_activity,
       list_contains(used, 'move_deal_stage')::INT AS has_moved_stage,
       list_contains(used, 'enable_automation')::INT AS has_enabled_automation,
       list_contains(used, 'view_dashboard')::INT AS has_viewed_dashboard,
       list_contains(used, 'invite_user')::INT AS has_invited_user,
       len(used) - list_contains(used, 'login')::INT AS distinct_features_used,
       (round((epoch_us(first_login_at) - epoch_us(trial_start_date)) / 36e7) / 10)::DECIMAL(18, 1)
           AS hours_to_first_login,
       (round((epoch_us(first_core_event_at) - epoch_us(trial_start_date)) / 36e7) / 10)
           ::DECIMAL(18, 1) AS hours_to_first_core_event,
       coalesce(first_core_event_at <= trial_start_date + INTERVAL 7 DAY, false)::INT
           AS is_activated_7d,
       coalesce(first_core_event_at <= trial_start_date + INTERVAL 14 DAY, false)::INT
           AS is_activated_14d,
       round((epoch_us((SELECT as_of FROM reporting_instant)) - epoch_us(last_core_event_at))
             / 864e8)::INT AS days_since_last_core_event
FROM clean_accounts a LEFT JOIN history h ON h.account_id = a.account_id
