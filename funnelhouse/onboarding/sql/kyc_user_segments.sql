WITH readings AS (
    SELECT user_id, network_type, if(isfinite(latency_ms), latency_ms, NULL) AS latency,
           if(isfinite(packet_loss), packet_loss, NULL) AS loss,
           if(isfinite(upload_speed_mbps), upload_speed_mbps, NULL) AS speed
    FROM kyc_network
), slowest AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY latency DESC NULLS LAST, loss DESC NULLS LAST, speed DESC NULLS LAST,
                 network_type DESC NULLS LAST) = 1
), people AS (
    SELECT *, if(isfinite(fraud_risk_score), fraud_risk_score, NULL) AS risk,
           camera_quality_score AS camera
    FROM kyc_users FULL JOIN kyc_devices USING (user_id) FULL JOIN slowest USING (user_id)
)
SELECT user_id, signup_time, signup_time::DATE AS signup_date, age,
       CASE WHEN age <= 17 THEN NULL WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34'
            WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64'
            WHEN age <= 120 THEN '65+' END AS age_band,
       country, acquisition_source, risk AS fraud_risk_score,
       CASE WHEN risk <= -0.01 THEN NULL WHEN risk <= 0.2 THEN 'low' WHEN risk <= 0.5 THEN 'medium'
            WHEN risk <= 0.8 THEN 'high' WHEN risk <= 1 THEN 'very_high' END AS fraud_risk_bucket,
       device_type, os, device_model, camera_quality_score,
       CASE WHEN camera <= -1 THEN NULL WHEN camera <= 3 THEN 'low' WHEN camera <= 6 THEN 'medium'
            WHEN camera <= 10 THEN 'high' END AS camera_quality_bucket,
       network_type, latency AS latency_ms,
       CASE WHEN latency <= -1 THEN NULL WHEN latency <= 100 THEN 'low_latency'
            WHEN latency <= 200 THEN 'medium_latency' WHEN latency <= 1000 THEN 'high_latency'
       END AS latency_bucket,
       loss AS packet_loss, speed AS upload_speed_mbps,
       CASE WHEN speed <= -1 THEN NULL WHEN speed <= 5 THEN 'slow' WHEN speed <= 15 THEN 'moderate'
            WHEN speed <= 1000 THEN 'fast' END AS upload_speed_bucket
FROM people
