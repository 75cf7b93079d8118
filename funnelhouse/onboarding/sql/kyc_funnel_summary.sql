WITH counts AS (
    SELECT kyc_step, step_no, count(DISTINCT user_id) AS users_reached,
           count(DISTINCT user_id) FILTER (status = 'success') AS users_succeeded,
           count(DISTINCT user_id) FILTER (status = 'fail') AS users_failed,
           count(DISTINCT user_id) FILTER (status = 'abandon') AS users_abandoned,
           (SELECT nullif(count(*), 0) FROM kyc_users) AS everyone
    FROM kyc_steps LEFT JOIN kyc_events USING (kyc_step) GROUP BY 1, 2
)
SELECT * EXCLUDE (everyone),
       users_reached / (SELECT nullif(users_reached, 0) FROM counts WHERE step_no = 1)
           AS reach_rate_vs_start,
       users_succeeded / nullif(users_reached, 0) AS success_rate_at_step,
       (round(1000 * users_reached / everyone) / 10)::DECIMAL(18, 1) AS reach_rate,
       (round(1000 * users_succeeded / everyone) / 10)::DECIMAL(18, 1) AS success_rate,
       users_reached - lag(users_succeeded, 1, users_reached) OVER (ORDER BY step_no) AS drop_off,
       (round(1000 * drop_off / nullif(users_reached, 0)) / 10)::DECIMAL(18, 1) AS drop_off_rate,
       lag(users_reached, 1, users_reached) OVER (ORDER BY step_no) - users_reached AS users_lost
FROM counts
