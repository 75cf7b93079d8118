WITH keyed(table_name, column_name, original_value, is_known, catch_all, amount_eur) AS (
    SELECT 'fact_deals', 'country_code', country_code,
           country_code IN (SELECT country_code FROM dim_geography), 'ZZ', amount_eur
    FROM fact_deals
    UNION ALL
    SELECT 'fact_deals', 'account_id', account_id,
           account_id IN (SELECT account_id FROM dim_account), 'UNKNOWN', amount_eur
    FROM fact_deals
    UNION ALL
    SELECT 'fact_product_events', 'country_code', country_code,
           country_code IN (SELECT country_code FROM dim_geography), 'ZZ', NULL
    FROM fact_product_events
    UNION ALL
    SELECT 'fact_product_events', 'event_name_canonical', event_name_canonical,
           event_name_canonical IN (SELECT event_name_canonical FROM dim_event_type),
           'unmapped', NULL
    FROM fact_product_events
)
SELECT table_name, column_name, original_value,
       if(is_known, original_value, catch_all) AS stored_value,
       (NOT is_known AND original_value <> catch_all)::INT AS is_remapped,
       count(*) AS row_count,
       sum(amount_eur)::DECIMAL(28, 2) AS total_eur
FROM keyed GROUP BY ALL
