WITH counts AS (
    SELECT (SELECT count(*) FROM kyc_users) AS total_users, count(*) AS users_with_events,
           count(*) FILTER (is_approved = 1) AS completed,
           count(*) FILTER (status = 'fail') AS failed,
           count(*) FILTER (status = 'abandon') AS abandoned
    FROM kyc_last_outcome
)
SELECT *,
       (round(1000 * completed / nullif(total_users, 0)) / 10)::DECIMAL(18, 1) AS completed_pct,
       (round(1000 * failed / nullif(total_users, 0)) / 10)::DECIMAL(18, 1) AS failed_pct,
       (round(1000 * abandoned / nullif(total_users, 0)) / 10)::DECIMAL(18, 1) AS abandoned_pct,
       completed / nullif(users_with_events, 0) AS approval_rate
FROM counts
