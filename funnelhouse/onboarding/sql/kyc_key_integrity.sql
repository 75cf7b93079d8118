WITH counts AS (SELECT
    (SELECT count(DISTINCT user_id) FROM kyc_users) AS users_in_users,
    (SELECT count(DISTINCT user_id) FROM kyc_devices) AS users_in_devices,
    (SELECT count(DISTINCT user_id) FROM kyc_network) AS users_in_network,
    (SELECT count(DISTINCT user_id) FROM kyc_sessions) AS users_in_sessions,
    (SELECT count(DISTINCT user_id) FROM kyc_events) AS users_in_events,
    (SELECT count(user_id) FROM (
        SELECT user_id FROM kyc_users INTERSECT SELECT user_id FROM kyc_devices
        INTERSECT SELECT user_id FROM kyc_sessions INTERSECT SELECT user_id FROM kyc_events))
        AS core_users,
    (SELECT count(DISTINCT user_id) FROM kyc_users ANTI JOIN kyc_events USING (user_id))
        AS users_without_events,
    (SELECT count(DISTINCT user_id) FROM kyc_events ANTI JOIN kyc_users USING (user_id))
        AS unknown_event_users,
    (SELECT count(DISTINCT session_id) FROM kyc_sessions) AS sessions_in_sessions,
    (SELECT count(DISTINCT session_id) FROM kyc_events) AS sessions_in_events,
    (SELECT count(DISTINCT session_id) FROM kyc_sessions ANTI JOIN kyc_events USING (session_id))
        AS sessions_without_events,
    (SELECT count(DISTINCT session_id) FROM kyc_events ANTI JOIN kyc_sessions USING (session_id))
        AS unknown_event_sessions
)
SELECT *, sessions_without_events + unknown_event_sessions = 0 AS session_sets_match FROM counts
