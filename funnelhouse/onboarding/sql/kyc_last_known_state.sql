WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY session_start NULLS LAST, event_id) AS place
    FROM kyc_enriched_events WHERE user_id IS NOT NULL
)
SELECT user_id, arg_max(event_id, place) AS event_id, arg_max(session_id, place) AS session_id,
       arg_max(session_start, place) AS session_start,
       arg_max(kyc_step, place) FILTER (step_no IS NOT NULL) AS kyc_step,
       arg_max(status, place) AS status, arg_max(error_code, place) AS error_code,
       arg_max(duration_seconds, place) AS duration_seconds,
       arg_max(retry_count, place) AS retry_count
FROM placed GROUP BY user_id
