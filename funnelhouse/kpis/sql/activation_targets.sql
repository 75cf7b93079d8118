SELECT slice_by, coalesce(v, 'Unknown') AS slice_value, count(*) AS trial_accounts,
       count(*) FILTER (hours_taken <= 168) AS activated_accounts,
       median(hours_taken) FILTER (hours_taken <= 168) AS median_hours,
       100 * activated_accounts / count(*) AS activation_rate,
       greatest(ceil(0.65 * count(*)) - activated_accounts, 0)::BIGINT AS accounts_short,
       activated_accounts >= 0.65 * count(*) AS meets_rate_target,
       coalesce(median_hours < 24, false) AS meets_speed_target
FROM (SELECT *, 'all' AS "all" FROM trial_accounts)
UNPIVOT INCLUDE NULLS (
    v FOR slice_by IN ("all", segment, acquisition_channel, industry, cohort_month))
GROUP BY 1, 2
