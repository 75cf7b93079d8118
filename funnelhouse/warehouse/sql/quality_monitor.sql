WITH marks AS (
    SELECT 'clean_accounts' AS table_name, batch_id, check_name, mark FROM clean_accounts
    UNPIVOT (mark FOR check_name IN (
        is_trial_date_missing, is_trial_end_missing, is_industry_imputed, is_country_unmapped))
    UNION ALL
    SELECT 'clean_users', batch_id, check_name, mark FROM clean_users
    UNPIVOT (mark FOR check_name IN (
        is_orphaned_user, is_role_imputed, is_never_seen, is_account_unmapped))
    UNION ALL
    SELECT 'clean_deals', batch_id, check_name, mark FROM clean_deals
    UNPIVOT (mark FOR check_name IN (
        is_amount_missing, is_stage_missing, is_account_unmapped, is_currency_unmapped))
    UNION ALL
    SELECT 'clean_product_events', batch_id, check_name, mark FROM clean_product_events
    UNPIVOT (mark FOR check_name IN (
        is_anonymous_event, is_account_missing, is_deal_unlinked, is_event_unmapped))
    UNION ALL
    SELECT 'stage_product_events', batch_id,
           unnest(['test_event', 'event_id_missing', 'event_date_missing']),
           unnest([coalesce(is_test_event, 0) <> 0, coalesce(trim(event_id, ' '), '') = '',
                   event_date IS NULL])::INT
    FROM stage_product_events
)
SELECT table_name, batch_id, check_name, count(*) AS row_count, sum(mark)::BIGINT AS flagged_rows,
       100 * avg(mark) AS flagged_rate
FROM marks GROUP BY ALL
