SELECT 'completion' AS section, 1 AS place, 'all' AS subject, NULL::TEXT AS detail,
       completed AS amount, completed_pct AS pct
FROM kyc_outcome_summary
UNION ALL
SELECT 'drop_off', row_number() OVER (ORDER BY drop_off DESC, step_no)::INT AS place, kyc_step,
       NULL, drop_off, drop_off_rate
FROM kyc_funnel_summary WHERE step_no BETWEEN 2 AND 9 QUALIFY place <= 3
UNION ALL
SELECT 'friction', friction_no, friction, NULL, affected_events, affected_pct
FROM kyc_friction_summary
UNION ALL
SELECT 'at_risk', place, attribute, segment, total_users, completion_rate FROM kyc_at_risk_segments
