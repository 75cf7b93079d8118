WITH checked AS (
    SELECT 'stage_accounts' AS table_name, account_id AS id, false AS undated FROM stage_accounts
    WHERE batch_id = (SELECT max(batch_id) FROM stage_accounts)
    UNION ALL
    SELECT 'stage_users', user_id, false FROM stage_users
    WHERE batch_id = (SELECT max(batch_id) FROM stage_users)
    UNION ALL
    SELECT 'stage_deals', deal_id, created_at IS NULL FROM stage_deals
    WHERE batch_id = (SELECT max(batch_id) FROM stage_deals)
    UNION ALL
    SELECT 'stage_product_events', event_id, event_date IS NULL AND event_timestamp IS NULL
    FROM stage_product_events WHERE coalesce(is_test_event, 0) = 0
), keyed AS (
    SELECT *, coalesce(trim(id, ' '), '') AS key_value FROM checked
)
SELECT table_name, 'duplicate_key' AS rule_name, key_value, count(*) AS row_count FROM keyed
WHERE key_value <> '' GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, 'missing_key', key_value, count(*) FROM keyed
WHERE key_value = '' AND table_name <> 'stage_product_events' GROUP BY ALL
UNION ALL
SELECT table_name, 'missing_date', key_value, count(*) FROM keyed WHERE undated GROUP BY ALL
UNION ALL
SELECT 'currency_rates', 'several_current_rates', currency_code, count(*) FROM currency_rates
WHERE effective_to IS NULL GROUP BY ALL HAVING count(*) > 1
