WITH visits AS (
    SELECT user_id, session_id,
           coalesce(kyc_step, 'Unknown') AS step,
           coalesce(status, 'Unknown') AS outcome,
           row_number() OVER in_order AS place,
           lead(coalesce(kyc_step, 'Unknown')) OVER in_order AS next_step,
           lead(session_id) OVER in_order AS next_session
    FROM (SELECT DISTINCT * FROM kyc_events WHERE user_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_id)
), moves AS (
    SELECT user_id, 'entry' AS move_type, 'None' AS from_step, 'None' AS from_status,
           step AS to_step
    FROM visits WHERE place = 1
    UNION ALL
    SELECT user_id,
           CASE WHEN next_step IS NULL THEN 'exit'
                WHEN next_session = session_id THEN 'same_session' ELSE 'other_session' END,
           step, outcome, coalesce(next_step, 'None')
    FROM visits
)
SELECT move_type, from_step, from_status, to_step,
       count(*) AS move_count,
       count(DISTINCT user_id) AS user_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_step, from_status) AS move_share
FROM moves
GROUP BY move_type, from_step, from_status, to_step
