WITH moves AS (
    SELECT here.kyc_step AS from_step, here.step_no, there.kyc_step AS to_step,
           here.users_succeeded AS users_succeeded_from, there.users_reached AS users_reached_to
    FROM kyc_funnel_summary here JOIN kyc_funnel_summary there ON there.step_no = here.step_no + 1
)
SELECT *,
       (SELECT count(DISTINCT user_id) FROM kyc_events e
        WHERE kyc_step = to_step AND NOT EXISTS (
            SELECT 1 FROM kyc_events p
            WHERE p.user_id = e.user_id AND p.kyc_step = from_step AND p.status = 'success'))
           AS users_skipping,
       (round(1000 * users_reached_to / nullif(users_succeeded_from, 0)) / 10)::DECIMAL(18, 1)
           AS conversion_rate
FROM moves
