WITH people AS (
    SELECT *, quantile_cont(latency_ms, [0.25, 0.5, 0.75]) OVER () AS l,
           quantile_cont(upload_speed_mbps, [0.25, 0.5, 0.75]) OVER () AS u
    FROM kyc_last_outcome LEFT JOIN kyc_user_segments USING (user_id)
), labelled AS (
    SELECT user_id, drop_step, network_type,
           CASE WHEN camera_quality_score BETWEEN 0 AND 3 THEN 'low(1-3)'
                WHEN camera_quality_score BETWEEN 4 AND 6 THEN 'mid(4-6)'
                WHEN camera_quality_score BETWEEN 7 AND 10 THEN 'high(7-10)' END AS camera_bucket,
           CASE WHEN latency_ms <= l[1] THEN 'low' WHEN latency_ms <= l[2] THEN 'mid_low'
                WHEN latency_ms <= l[3] THEN 'mid_high' WHEN latency_ms > l[3] THEN 'high'
           END AS latency_quartile,
           CASE WHEN upload_speed_mbps <= u[1] THEN 'slow'
                WHEN upload_speed_mbps <= u[2] THEN 'mid_slow'
                WHEN upload_speed_mbps <= u[3] THEN 'mid_fast'
                WHEN upload_speed_mbps > u[3] THEN 'fast' END AS upload_quartile,
           unnest(['document_upload', 'document_validation', 'selfie_capture', 'face_match'])
               AS kyc_step
    FROM people
), members AS (
    SELECT * FROM labelled
    UNPIVOT (segment FOR attribute IN (network_type, camera_bucket, latency_quartile,
                                       upload_quartile))
)
SELECT attribute, segment, kyc_step, count(arrived) AS users_reached,
       count(*) FILTER (drop_step = kyc_step) AS drop_users,
       coalesce(drop_users / nullif(users_reached, 0), 0) AS drop_rate
FROM members
LEFT JOIN (SELECT DISTINCT user_id, kyc_step, 1 AS arrived FROM kyc_events)
    USING (user_id, kyc_step)
GROUP BY 1, 2, 3
