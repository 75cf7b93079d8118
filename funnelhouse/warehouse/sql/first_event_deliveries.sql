-- The rows of the event fact, with all columns of the clean table.
SELECT * REPLACE (coalesce(event_name_canonical, 'unmapped') AS event_name_canonical,
                  coalesce(country_code, 'ZZ') AS country_code),
       strftime(event_date, '%Y%m%d')::INT AS event_date_sk
FROM ranked_events
WHERE event_date IS NOT NULL AND (source_event_id IS NULL OR delivery_no = 1)
