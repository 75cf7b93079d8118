SELECT event_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY session_id NULLS LAST, event_id)
           AS journey_no,
       session_id, kyc_step, status
FROM kyc_enriched_events
WHERE user_id IN (
    SELECT user_id FROM kyc_events WHERE kyc_step = 'phone_verification'
    EXCEPT SELECT user_id FROM kyc_events WHERE kyc_step = 'start_kyc' AND status = 'success')
