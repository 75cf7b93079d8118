SELECT kyc_step, metric, count(*) AS event_count,
       nullif(corr(x, (status = 'fail')::INT), 'NaN') AS fail_correlation,
       nullif(corr(x, (status = 'abandon')::INT), 'NaN') AS abandon_correlation
FROM kyc_event_metrics
WHERE step_no IS NOT NULL AND status IN ('success', 'fail', 'abandon') GROUP BY ALL
