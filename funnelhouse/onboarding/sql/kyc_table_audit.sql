WITH typed AS (
    SELECT *, if(column_name IN ('age', 'fraud_risk_score', 'camera_quality_score', 'latency_ms',
                                 'packet_loss', 'upload_speed_mbps', 'event_id',
                                 'duration_seconds', 'retry_count'), cell, NULL)::DOUBLE AS raw
    FROM kyc_source_cells
), usable AS (
    SELECT *, if(NOT isfinite(raw), NULL, cell) AS kept, if(isfinite(raw), raw, NULL) AS x
    FROM typed
)
SELECT table_name, column_name, count(*) AS row_count, duplicate_rows,
       count(*) - count(kept) AS null_count, count(DISTINCT kept) AS distinct_count,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM usable GROUP BY ALL
