WITH people AS (
    SELECT 'all' AS "all", job_role, a.account_id, user_status, recency_band
    FROM clean_users u LEFT JOIN clean_accounts a ON a.account_id = u.account_id
)
SELECT slice_by, slice_value, count(*) AS user_count,
       count(*) FILTER (user_status = 'active') AS accepted_users,
       100 * accepted_users / user_count AS acceptance_rate,
       count(*) FILTER (recency_band = 'Active (0-7d)') AS seen_0_7d,
       count(*) FILTER (recency_band = 'Recent (8-14d)') AS seen_8_14d,
       count(*) FILTER (recency_band = 'Fading (15-30d)') AS seen_15_30d,
       count(*) FILTER (recency_band = 'Dormant (30d+)') AS dormant,
       count(*) FILTER (recency_band = 'Never') AS never_seen
FROM people UNPIVOT (slice_value FOR slice_by IN ("all", job_role, account_id)) GROUP BY 1, 2
