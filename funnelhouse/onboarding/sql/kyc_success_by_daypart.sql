SELECT derived_time_of_day, count(*) AS event_count,
       count(*) FILTER (status = 'success') AS success_events,
       (round(1000 * success_events / event_count) / 10)::DECIMAL(18, 1) AS success_pct
FROM kyc_enriched_events WHERE session_start IS NOT NULL GROUP BY 1
