SELECT if(is_approved = 1, 'completed', 'dropped') AS outcome, count(*) AS user_count,
       avg(session_duration_minutes) AS mean_minutes,
       median(session_duration_minutes) AS median_minutes
FROM kyc_last_outcome JOIN kyc_session_durations USING (session_id, user_id)
WHERE session_duration_minutes IS NOT NULL GROUP BY ALL
