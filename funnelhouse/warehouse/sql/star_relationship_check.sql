WITH links(child_table, child_column, parent_table) AS (VALUES
    ('fact_product_events', 'account_id', 'dim_account'),
    ('fact_product_events', 'user_id', 'dim_user'),
    ('fact_product_events', 'event_date_sk', 'dim_date'),
    ('fact_product_events', 'event_name_canonical', 'dim_event_type'),
    ('fact_product_events', 'country_code', 'dim_geography'),
    ('fact_deals', 'account_id', 'dim_account'),
    ('fact_deals', 'created_date_sk', 'dim_date'),
    ('fact_deals', 'country_code', 'dim_geography'),
    ('fact_account_activation', 'account_id', 'dim_account'),
    ('dim_user', 'account_id', 'dim_account'),
    ('dim_account', 'country_code', 'dim_geography')
), children AS (
    SELECT 'fact_product_events' AS owner,
           unnest(['account_id', 'user_id', 'event_date_sk', 'event_name_canonical',
                   'country_code']) AS field,
           unnest([account_id, user_id, event_date_sk::TEXT, event_name_canonical, country_code])
               AS pointer
    FROM fact_product_events
    UNION ALL
    SELECT 'fact_deals', unnest(['account_id', 'created_date_sk', 'country_code']),
           unnest([account_id, created_date_sk::TEXT, country_code])
    FROM fact_deals
    UNION ALL
    SELECT 'fact_account_activation', 'account_id', account_id FROM fact_account_activation
    UNION ALL SELECT 'dim_user', 'account_id', account_id FROM dim_user
    UNION ALL SELECT 'dim_account', 'country_code', country_code FROM dim_account
), parents AS (
    SELECT 'dim_account' AS parent, account_id AS id FROM dim_account
    UNION ALL SELECT 'dim_user', user_id FROM dim_user
    UNION ALL SELECT 'dim_date', date_sk::TEXT FROM dim_date
    UNION ALL SELECT 'dim_event_type', event_name_canonical FROM dim_event_type
    UNION ALL SELECT 'dim_geography', country_code FROM dim_geography
)
SELECT links.*, count(field) AS child_rows, count(field) - count(pointer) AS null_rows,
       count(pointer) - count(id) AS dangling_rows,
       count(DISTINCT pointer) FILTER (id IS NULL) AS dangling_keys
FROM links
LEFT JOIN children ON owner = child_table AND field = child_column
LEFT JOIN parents ON parent = parent_table AND id = pointer
GROUP BY ALL
