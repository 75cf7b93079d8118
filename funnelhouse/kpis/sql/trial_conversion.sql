SELECT slice_by, coalesce(v, 'Unknown') AS slice_value, count(*) AS trials_started,
       count(*) FILTER (trial_end_date < (SELECT as_of FROM reporting_instant)
                        AND account_status = 'active') AS converted_accounts,
       100 * avg(coalesce(trial_end_date < (SELECT as_of FROM reporting_instant)
                          AND account_status = 'active', false)::INT) AS conversion_rate
FROM dim_account
UNPIVOT INCLUDE NULLS (v FOR slice_by IN (acquisition_channel, segment, country_code, cohort_month))
WHERE trial_start_date <= (SELECT as_of FROM reporting_instant) GROUP BY 1, 2
