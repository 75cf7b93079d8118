SELECT kyc_step, step_no, error_code, count(*) AS failed_events,
       count(*) / sum(count(*)) OVER (PARTITION BY step_no) AS step_share,
       row_number() OVER (PARTITION BY step_no ORDER BY count(*) DESC, error_code)::INT AS code_rank
FROM kyc_enriched_events
WHERE step_no IS NOT NULL AND status = 'fail' AND error_code IS NOT NULL GROUP BY 1, 2, 3
