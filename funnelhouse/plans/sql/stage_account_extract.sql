WITH accepted AS (
    SELECT source_file, line_no, [nullif(field, '') FOR field IN fields] AS f
    FROM checked_lines WHERE feed = 'accounts' AND is_record AND reason IS NULL
)
SELECT source_file, line_no, f[1] AS account_id, f[2] AS account_name, f[3] AS country_code,
       f[4] AS city, f[5] AS industry, f[6] AS employee_band, f[7] AS segment,
       f[8]::TIMESTAMP AS created_at, f[9]::TIMESTAMP AS trial_start_date,
       f[10]::TIMESTAMP AS trial_end_date, f[11] AS account_status, f[12] AS acquisition_channel,
       (SELECT coalesce(max(batch_id), 0) + 1 FROM staged_loads) AS batch_id,
       TIMESTAMP '2026-05-21 02:00:00' AS loaded_at
FROM accepted
