SELECT kyc_step, retry_count, count(*) FILTER (status = 'success') AS success,
       count(*) FILTER (status = 'fail') AS fail, count(*) FILTER (status = 'abandon') AS abandon
FROM kyc_enriched_events WHERE step_no IS NOT NULL AND retry_count IS NOT NULL GROUP BY ALL
