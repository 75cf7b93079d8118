SELECT attribute, segment, count(*) AS total_users, count(is_approved) AS started_users,
       count(*) FILTER (is_approved = 1) AS completed,
       (round(1000 * completed / total_users) / 10)::DECIMAL(18, 1) AS completion_rate,
       avg(is_approved) AS approval_rate
FROM (SELECT * FROM kyc_user_segments LEFT JOIN kyc_last_outcome USING (user_id))
UNPIVOT (segment FOR attribute IN (country, age_band, acquisition_source, fraud_risk_bucket,
                                   device_type, os, camera_quality_bucket, network_type,
                                   latency_bucket, upload_speed_bucket))
WHERE is_approved IS NOT NULL
   OR attribute NOT IN ('network_type', 'latency_bucket', 'upload_speed_bucket')
GROUP BY 1, 2
