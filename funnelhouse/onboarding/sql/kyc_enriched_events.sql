SELECT event_id, e.user_id, e.session_id, e.kyc_step, step_no, status, duration_seconds,
       retry_count, error_code, session_start, time_of_day,
       CASE WHEN hour(session_start) < 5 THEN 'night' WHEN hour(session_start) < 12 THEN 'morning'
            WHEN hour(session_start) < 17 THEN 'afternoon'
            WHEN hour(session_start) < 21 THEN 'evening'
            WHEN hour(session_start) < 24 THEN 'night' END AS derived_time_of_day,
       dayname(session_start) AS day_of_week, u.* EXCLUDE (user_id)
FROM (SELECT DISTINCT * FROM kyc_events) e
LEFT JOIN kyc_steps n ON n.kyc_step = e.kyc_step
LEFT JOIN kyc_sessions s ON s.session_id = e.session_id AND s.user_id = e.user_id
LEFT JOIN kyc_user_segments u ON u.user_id = e.user_id
