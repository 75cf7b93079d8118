SELECT table_name, batch_id, count(*) AS row_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       lag(count(*)) OVER (PARTITION BY table_name ORDER BY batch_id) AS prior_rows,
       100 * (row_count - prior_rows) / prior_rows AS growth_rate
FROM staged_loads GROUP BY table_name, batch_id
