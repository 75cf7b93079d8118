SELECT slice_by, coalesce(v, 'Unknown') AS slice_value, count(*) AS account_count,
       count(*) FILTER (active_users_30d = 0) AS idle_accounts,
       sum(total_users_provisioned)::BIGINT AS seats, sum(active_users_30d)::BIGINT AS active_users,
       100 * active_users / seats AS utilisation_rate
FROM (SELECT *, 'all' AS "all" FROM fact_account_activation)
UNPIVOT INCLUDE NULLS (v FOR slice_by IN ("all", segment, acquisition_channel, country_code))
WHERE account_status = 'active' AND total_users_provisioned > 0 GROUP BY 1, 2
