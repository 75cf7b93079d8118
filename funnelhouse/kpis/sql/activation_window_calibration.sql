WITH tried AS (
    SELECT window_days::INT AS window_days, account_id,
           coalesce(hours_taken <= 24 * window_days, false) AS activated,
           if(account_id IS NULL, NULL, account_status IS NOT DISTINCT FROM 'active')::INT AS paid
    FROM generate_series(1, 30) lengths(window_days)
    LEFT JOIN (SELECT * FROM trial_accounts
               WHERE trial_end_date < (SELECT as_of FROM reporting_instant)) ON true
)
SELECT window_days, count(account_id) AS trial_accounts,
       count(*) FILTER (activated) AS activated_accounts,
       count(*) FILTER (activated AND paid = 1) AS activated_converted,
       100 * avg(paid) FILTER (activated) AS conversion_if_activated,
       100 * avg(paid) FILTER (NOT activated) AS conversion_if_not
FROM tried GROUP BY ALL
