SELECT slice_by, coalesce(v, 'Unknown') AS slice_value, count(*) AS trial_accounts,
       count(*) FILTER (hours_taken <= 168) AS activated_accounts,
       100 * activated_accounts / count(*) AS activation_rate
FROM trial_accounts
UNPIVOT INCLUDE NULLS (v FOR slice_by IN (segment, acquisition_channel, country_code, industry))
GROUP BY 1, 2
