SELECT source_file, 'stage_' || feed AS table_name,
       (SELECT coalesce(max(batch_id), 0) + 1 FROM staged_loads) AS batch_id,
       if(readable, 'SUCCESS', 'FAILED') AS load_status,
       count(*) FILTER (is_record AND reason IS NULL) AS rows_loaded,
       count(*) FILTER (is_record AND reason IS NOT NULL) AS rows_rejected,
       CASE WHEN feed IS NULL THEN 'the folder names no known feed'
            WHEN NOT readable THEN 'the header doesn''t list the declared columns'
       END AS error_message
FROM checked_lines GROUP BY source_file, feed, readable
