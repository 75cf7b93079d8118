WITH widths(table_name, column_count) AS (VALUES
    ('stage_geography', 9), ('stage_accounts', 15), ('stage_users', 14), ('stage_deals', 16),
    ('stage_product_events', 17)
), stamps AS (
    SELECT *, max(batch_id) OVER (PARTITION BY table_name) AS newest FROM staged_loads
)
SELECT table_name, count(batch_id) AS row_count, column_count,
       count(DISTINCT batch_id) AS batch_count, max(batch_id) AS latest_batch_id,
       count(*) FILTER (batch_id = newest) AS latest_batch_rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM widths LEFT JOIN stamps USING (table_name) GROUP BY ALL
