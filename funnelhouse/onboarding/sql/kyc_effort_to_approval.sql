WITH marked AS (
    SELECT *, min(event_id) FILTER (step_no = 10) OVER (PARTITION BY user_id) AS approval_event_id
    FROM kyc_enriched_events WHERE user_id IS NOT NULL
)
SELECT user_id, approval_event_id, count(*) AS steps_to_approval,
       count(DISTINCT session_id) AS session_count,
       count(*) FILTER (status = 'fail') AS failed_events,
       count(*) FILTER (retry_count > 0) AS retried_events,
       sum(duration_seconds)::BIGINT AS seconds_to_verify
FROM marked WHERE event_id <= approval_event_id GROUP BY ALL
