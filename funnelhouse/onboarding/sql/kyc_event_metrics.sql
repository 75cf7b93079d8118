-- One row per event and measurement that it has.
SELECT * FROM (
    SELECT kyc_step, step_no, status, network_type, latency_ms, packet_loss, upload_speed_mbps,
           camera_quality_score::DOUBLE AS camera_quality_score,
           duration_seconds::DOUBLE AS duration_seconds
    FROM kyc_enriched_events
) UNPIVOT (x FOR metric IN (latency_ms, packet_loss, upload_speed_mbps, camera_quality_score,
                            duration_seconds))
