WITH working AS (
    SELECT 'all' AS "all", e.account_id, a.segment, a.country_code, u.job_role, iso_week, e.user_id
    FROM clean_product_events e
    LEFT JOIN dim_account a ON a.account_id = e.account_id
    LEFT JOIN clean_users u ON u.user_id = e.user_id
    WHERE e.account_id IS NOT NULL AND e.user_id IS NOT NULL AND iso_week IS NOT NULL
      AND event_name_canonical IS DISTINCT FROM 'login'
)
SELECT slice_by, coalesce(v, 'Unknown') AS slice_value, iso_week,
       count(DISTINCT user_id) AS active_users
FROM working
UNPIVOT INCLUDE NULLS (v FOR slice_by IN ("all", account_id, segment, country_code, job_role))
GROUP BY ALL
