WITH spans AS (
    SELECT network_type, metric, if(min(x) = max(x), min(x) - 0.5, min(x)) AS lo,
           if(min(x) = max(x), max(x) + 0.5, max(x)) AS hi, (hi - lo) / 20 AS w
    FROM kyc_event_metrics
    WHERE network_type IS NOT NULL AND metric IN ('packet_loss', 'upload_speed_mbps', 'latency_ms')
    GROUP BY 1, 2
), edges AS (
    SELECT network_type, metric, k::INT AS bin_no, lo + (k - 1) * w AS bin_low,
           if(k = 20, hi, lo + k * w) AS bin_high
    FROM (SELECT *, unnest(generate_series(1, 20)) AS k FROM spans)
)
SELECT e.*, count(x) AS event_count
FROM edges e
LEFT JOIN kyc_event_metrics m ON m.network_type = e.network_type AND m.metric = e.metric
    AND x >= bin_low AND (x < bin_high OR bin_no = 20)
GROUP BY ALL
