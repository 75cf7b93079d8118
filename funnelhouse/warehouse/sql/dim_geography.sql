SELECT * EXCLUDE (batch_id, loaded_at) FROM clean_geography WHERE country_code <> 'ZZ'
UNION ALL
SELECT 'ZZ', 'Unknown', 'Unknown', 'Unknown', 'EUR', 'Unknown'
