WITH latest AS (
    SELECT account_id, account_status, max(event_date) FILTER (is_core_event = 1) AS last_core_date
    FROM clean_accounts LEFT JOIN clean_product_events USING (account_id) GROUP BY ALL
), silent AS (
    SELECT *, ((SELECT as_of::DATE FROM reporting_instant) - last_core_date)::INT AS days_since_core
    FROM latest
)
SELECT *, CASE WHEN days_since_core IS NULL THEN 'No Activity'
               WHEN days_since_core < 14 THEN 'Green'
               WHEN days_since_core <= 30 THEN 'Amber' ELSE 'Red' END AS risk_band
FROM silent
