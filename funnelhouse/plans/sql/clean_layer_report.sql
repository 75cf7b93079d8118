SELECT 'clean_geography' AS table_name, 1 AS step_no, count(*) AS row_count,
       NULL::BIGINT AS account_count, NULL::BIGINT AS unmapped_rows
FROM clean_geography
UNION ALL
SELECT 'clean_accounts', 2, count(*), count(DISTINCT account_id),
       count(*) FILTER (is_country_unmapped = 1)
FROM clean_accounts
UNION ALL
SELECT 'clean_users', 3, count(*), count(DISTINCT account_id),
       count(*) FILTER (is_account_unmapped = 1)
FROM clean_users
UNION ALL
SELECT 'clean_deals', 4, count(*), count(DISTINCT account_id),
       count(*) FILTER (is_account_unmapped = 1)
FROM clean_deals
UNION ALL
SELECT 'clean_product_events', 5, count(*), count(DISTINCT account_id),
       count(*) FILTER (is_event_unmapped = 1)
FROM clean_product_events
