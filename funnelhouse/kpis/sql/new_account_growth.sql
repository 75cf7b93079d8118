WITH signups AS (
    SELECT slice_by, coalesce(v, 'Unknown') AS slice_value, cohort_month, account_id
    FROM (SELECT *, 'all' AS "all" FROM dim_account WHERE cohort_month IS NOT NULL)
    UNPIVOT INCLUDE NULLS (v FOR slice_by IN ("all", country_code, segment, acquisition_channel,
                                              industry))
), grid AS (
    SELECT DISTINCT slice_by, slice_value, strftime(unnest((
        SELECT generate_series(date_trunc('month', min(account_created_at)),
                               max(account_created_at), INTERVAL 1 MONTH)
        FROM dim_account)), '%Y-%m') AS cohort_month
    FROM signups
)
SELECT slice_by, slice_value, cohort_month, count(account_id) AS new_accounts,
       lag(count(account_id)) OVER (PARTITION BY slice_by, slice_value ORDER BY cohort_month)
           AS prior_accounts,
       100 * (new_accounts - prior_accounts) / nullif(prior_accounts, 0) AS growth_rate
FROM grid LEFT JOIN signups USING (slice_by, slice_value, cohort_month) GROUP BY 1, 2, 3
