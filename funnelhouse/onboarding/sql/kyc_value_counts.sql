WITH cells AS (
    SELECT unnest(['country', 'acquisition_source']) AS column_name,
           unnest([country, acquisition_source]) AS category
    FROM kyc_users
    UNION ALL SELECT unnest(['device_type', 'os']), unnest([device_type, os]) FROM kyc_devices
    UNION ALL SELECT 'network_type', network_type FROM kyc_network
    UNION ALL
    SELECT unnest(['kyc_step', 'status', 'error_code', 'retry_count']),
           unnest([kyc_step, status, error_code, retry_count::TEXT])
    FROM (SELECT DISTINCT * FROM kyc_events)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY column_name) AS considered FROM cells
)
SELECT column_name, category, count(*) AS row_count,
       (round(1000 * count(*) / max(considered)) / 10)::DECIMAL(18, 1) AS share_pct
FROM sized WHERE category IS NOT NULL GROUP BY ALL
