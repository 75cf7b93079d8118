WITH stops AS (
    SELECT f.kyc_step AS drop_step, step_no,
           (SELECT count(*) FROM kyc_last_outcome l WHERE l.drop_step = f.kyc_step) AS drop_users,
           users_reached
    FROM kyc_funnel_summary f WHERE step_no < 10
)
SELECT *, drop_users / nullif(users_reached, 0) AS drop_rate_given_reached,
       (round(1000 * drop_users / (SELECT nullif(count(*), 0) FROM kyc_users)) / 10)
           ::DECIMAL(18, 1) AS pct_of_all_users,
       row_number() OVER (ORDER BY drop_users DESC, step_no)::INT AS drop_rank
FROM stops
