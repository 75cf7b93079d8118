SELECT DISTINCT user_id, event_id, session_id, kyc_step, status,
       (kyc_step IS NOT DISTINCT FROM 'kyc_approved')::INT AS is_approved,
       nullif(kyc_step, 'kyc_approved') AS drop_step
FROM kyc_events WHERE user_id IS NOT NULL
QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id)
