-- Every delivered line with its fields. A feed's kinds give each field's type: text, time (t),
-- flag (i) or amount (a).
WITH feeds(feed, header, kinds) AS (VALUES
    ('geography', 'country_code,country_name,region,market,currency,sales_region', '......'),
    ('accounts', 'account_id,account_name,country_code,city,industry,employee_band,segment,'
        || 'created_at,trial_start_date,trial_end_date,account_status,acquisition_channel',
        '.......ttt..'),
    ('users', 'user_id,account_id,full_name,email,job_role,user_status,created_at,last_seen_at,'
        || 'timezone,locale,is_admin', '......tt..i'),
    ('deals', 'deal_id,account_id,owner_user_id,pipeline_id,current_stage_id,status,created_at,'
        || 'closed_at,last_stage_changed_at,amount,currency,country_code,source_system',
        '......ttta...'),
    ('product_events', 'event_id,event_name,user_id,account_id,deal_id,event_timestamp,'
        || 'ingested_at,event_date,platform,device_type,app_version,country_code,is_test_event,'
        || 'source_system', '.....ttt....i.')
), cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
    FROM extract_lines LEFT JOIN feeds ON starts_with(source_file, feed || '/')
), parsed AS (
    SELECT *, if(array_to_string(pieces, ',') = line_text,
                 [if(p[1] = '"', replace(p[2:-2], '""', '"'), p) FOR p IN pieces], NULL) AS fields
    FROM cut
), judged AS (
    SELECT *,
           coalesce(bool_or(line_no = 1 AND fields = string_split(header, ','))
                    OVER (PARTITION BY source_file), false) AS readable,
           len(fields) IS DISTINCT FROM length(kinds) AS malformed,
           [n FOR n IN range(1, length(kinds) + 1) IF fields[n] <> '' AND NOT CASE kinds[n]
               WHEN 't' THEN regexp_full_match(fields[n], '\d{4}-.*') AND fields[n] >= '0001'
                   AND strftime(try_cast(fields[n] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g')
                       IS NOT DISTINCT FROM fields[n]
               WHEN 'i' THEN regexp_full_match(fields[n], '[0-9]')
               WHEN 'a' THEN regexp_full_match(fields[n], '-?[0-9]{1,14}([.][0-9]{1,4})?')
               ELSE true END][1] AS unfit
    FROM parsed
)
SELECT source_file, line_no, line_text, feed, fields, readable,
       readable AND line_no <> 1 AND coalesce(line_text, '') <> '' AS is_record,
       CASE WHEN malformed THEN 'malformed' WHEN unfit IS NOT NULL THEN 'bad_value' END AS reason,
       if(malformed, NULL, string_split(header, ',')[unfit]) AS bad_column,
       if(malformed, NULL, fields[unfit]) AS bad_value
FROM judged
