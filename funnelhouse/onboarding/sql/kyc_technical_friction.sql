SELECT attribute, segment, count(*) AS event_count,
       count(*) FILTER (status = 'fail') AS failed_events,
       (round(1000 * failed_events / event_count) / 10)::DECIMAL(18, 1) AS fail_pct
FROM kyc_enriched_events
UNPIVOT (segment FOR attribute IN (network_type, camera_quality_bucket, latency_bucket,
                                   upload_speed_bucket))
WHERE step_no BETWEEN 4 AND 7 GROUP BY 1, 2
