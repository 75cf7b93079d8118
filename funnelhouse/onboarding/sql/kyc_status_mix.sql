WITH statuses AS (
    SELECT status FROM kyc_enriched_events WHERE step_no IS NOT NULL AND status IS NOT NULL
    UNION SELECT unnest(['success', 'fail', 'abandon'])
), grid AS (
    SELECT *, unnest((SELECT list(status) FROM statuses)) AS status FROM kyc_steps
), counts AS (
    SELECT kyc_step, step_no, status, count(event_id) AS n, count(DISTINCT user_id) AS people,
           if(status IN ('success', 'fail', 'abandon'), people, NULL) AS usual
    FROM grid LEFT JOIN kyc_enriched_events USING (kyc_step, step_no, status) GROUP BY 1, 2, 3
)
SELECT kyc_step, step_no, status, n AS event_count,
       n / nullif(sum(n) OVER (PARTITION BY step_no), 0) AS event_share, people AS user_count,
       usual / nullif(sum(usual) OVER (PARTITION BY step_no), 0) AS user_share
FROM counts
