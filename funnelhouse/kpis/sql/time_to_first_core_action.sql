SELECT slice_by, coalesce(v, 'Unknown') AS slice_value, count(*) AS activated_accounts,
       quantile_cont(hours_taken, 0.25) AS p25_hours, median(hours_taken) AS median_hours,
       quantile_cont(hours_taken, 0.75) AS p75_hours
FROM trial_accounts
UNPIVOT INCLUDE NULLS (v FOR slice_by IN (segment, acquisition_channel, industry))
WHERE hours_taken <= 168 GROUP BY 1, 2
