-- What the sources must still measure after they were exported and read back.
SELECT table_name, column_name, count(*) AS row_count,
       count(*) - count(nullif(cell, '')) AS null_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count,
       if(column_name IN ('user_id', 'country', 'acquisition_source', 'device_type', 'os',
                          'device_model', 'network_type', 'session_id', 'time_of_day', 'kyc_step',
                          'status', 'error_code'),
          coalesce(sum(length(cell)), 0), NULL)::BIGINT AS char_count
FROM kyc_source_cells GROUP BY 1, 2
