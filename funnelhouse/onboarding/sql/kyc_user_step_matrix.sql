WITH visited AS (
    SELECT user_id, list(coalesce(step_no, 0)) AS seen,
           list(coalesce(if(status = 'success', step_no, 0), 0)) AS passed
    FROM kyc_events LEFT JOIN kyc_steps USING (kyc_step) WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id,
       (1 IN seen)::INT AS reached_1, (2 IN seen)::INT AS reached_2,
       (3 IN seen)::INT AS reached_3, (4 IN seen)::INT AS reached_4,
       (5 IN seen)::INT AS reached_5, (6 IN seen)::INT AS reached_6,
       (7 IN seen)::INT AS reached_7, (8 IN seen)::INT AS reached_8,
       (9 IN seen)::INT AS reached_9, (10 IN seen)::INT AS reached_10,
       (1 IN passed)::INT AS succeeded_1, (2 IN passed)::INT AS succeeded_2,
       (3 IN passed)::INT AS succeeded_3, (4 IN passed)::INT AS succeeded_4,
       (5 IN passed)::INT AS succeeded_5, (6 IN passed)::INT AS succeeded_6,
       (7 IN passed)::INT AS succeeded_7, (8 IN passed)::INT AS succeeded_8,
       (9 IN passed)::INT AS succeeded_9, (10 IN passed)::INT AS succeeded_10
FROM visited
