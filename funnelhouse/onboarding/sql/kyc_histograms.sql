WITH spans AS (
    SELECT metric, if(metric = 'latency_ms', 50, 40) AS bins,
           if(min(x) = max(x), min(x) - 0.5, min(x)) AS lo,
           if(min(x) = max(x), max(x) + 0.5, max(x)) AS hi, (hi - lo) / bins AS w
    FROM kyc_event_metrics WHERE metric IN ('duration_seconds', 'latency_ms') GROUP BY 1
), edges AS (
    SELECT metric, k::INT AS bin_no, lo + (k - 1) * w AS bin_low,
           if(k = bins, hi, lo + k * w) AS bin_high, k = bins AS is_last
    FROM (SELECT *, unnest(generate_series(1, bins)) AS k FROM spans)
)
SELECT e.* EXCLUDE (is_last), count(x) AS event_count
FROM edges e
LEFT JOIN kyc_event_metrics m ON m.metric = e.metric AND x >= bin_low AND (x < bin_high OR is_last)
GROUP BY ALL
