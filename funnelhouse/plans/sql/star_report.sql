SELECT 'dim_date' AS table_name, 1 AS step_no, count(*) AS row_count,
       NULL::BIGINT AS account_count, NULL::DECIMAL(28, 2) AS total_eur
FROM dim_date
UNION ALL SELECT 'dim_event_type', 2, count(*), NULL, NULL FROM dim_event_type
UNION ALL SELECT 'dim_geography', 3, count(*), NULL, NULL FROM dim_geography
UNION ALL SELECT 'dim_account', 4, count(*), count(DISTINCT account_id), NULL FROM dim_account
UNION ALL SELECT 'dim_user', 5, count(*), count(DISTINCT account_id), NULL FROM dim_user
UNION ALL
SELECT 'fact_deals', 6, count(*), count(DISTINCT account_id), sum(amount_eur)::DECIMAL(28, 2)
FROM fact_deals
UNION ALL
SELECT 'fact_product_events', 7, count(*), count(DISTINCT account_id), NULL
FROM fact_product_events
UNION ALL
SELECT 'fact_account_activation', 8, count(*), count(DISTINCT account_id),
       sum(total_pipeline_eur)::DECIMAL(28, 2)
FROM fact_account_activation
