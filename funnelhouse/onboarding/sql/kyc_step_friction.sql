SELECT kyc_step, step_no, count(event_id) AS event_count, avg(duration_seconds) AS mean_duration,
       median(duration_seconds::DOUBLE) AS median_duration, avg(retry_count) AS mean_retries,
       max(retry_count) AS max_retries, avg((retry_count > 0)::INT) AS retry_rate,
       (round(1000 * count(*) FILTER (status = 'fail') / nullif(event_count, 0)) / 10)
           ::DECIMAL(18, 1) AS fail_pct,
       (round(1000 * count(*) FILTER (status = 'abandon') / nullif(event_count, 0)) / 10)
           ::DECIMAL(18, 1) AS abandon_pct
FROM kyc_steps LEFT JOIN kyc_enriched_events USING (kyc_step, step_no) GROUP BY 1, 2
