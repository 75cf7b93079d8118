SELECT session_id, user_id, session_start,
       session_start + to_seconds(max(duration_seconds)) AS session_end,
       count(event_id) AS event_count,
       (epoch_us(session_end) - epoch_us(session_start)) / 6e7 AS session_duration_minutes,
       sum(duration_seconds) / 60 AS total_event_minutes
FROM kyc_sessions LEFT JOIN (SELECT DISTINCT * FROM kyc_events) USING (session_id, user_id)
GROUP BY 1, 2, 3
