-- The load stamp of every staged row.
SELECT 'stage_geography' AS table_name, batch_id, loaded_at FROM stage_geography
UNION ALL SELECT 'stage_accounts', batch_id, loaded_at FROM stage_accounts
UNION ALL SELECT 'stage_users', batch_id, loaded_at FROM stage_users
UNION ALL SELECT 'stage_deals', batch_id, loaded_at FROM stage_deals
UNION ALL SELECT 'stage_product_events', batch_id, loaded_at FROM stage_product_events
