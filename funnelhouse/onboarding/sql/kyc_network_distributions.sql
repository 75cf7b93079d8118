SELECT network_type, metric, count(*) AS value_count, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM kyc_event_metrics
WHERE network_type IS NOT NULL AND metric IN ('packet_loss', 'upload_speed_mbps', 'latency_ms')
GROUP BY ALL
