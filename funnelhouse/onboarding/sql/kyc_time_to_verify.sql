SELECT attribute, segment, count(*) AS approved_users, avg(steps_to_approval) AS mean_steps,
       avg(session_count) AS mean_sessions,
       sum(retried_events) / sum(steps_to_approval) AS retry_rate,
       avg(seconds_to_verify) AS mean_seconds,
       quantile_cont(seconds_to_verify::DOUBLE, 0.5) AS median_seconds,
       quantile_cont(seconds_to_verify::DOUBLE, 0.9) AS p90_seconds
FROM (SELECT *, 'all' AS "all"
      FROM kyc_effort_to_approval LEFT JOIN kyc_user_segments USING (user_id))
UNPIVOT (segment FOR attribute IN (
    "all", country, age_band, acquisition_source, fraud_risk_bucket, device_type, os,
    camera_quality_bucket, network_type, latency_bucket, upload_speed_bucket))
GROUP BY 1, 2
