SELECT coalesce(account_segment, 'Unknown') AS account_segment,
       count(DISTINCT user_id) AS admin_count,
       count(DISTINCT user_id) FILTER (feature_category = 'Pipeline Management') AS deal_admins,
       count(DISTINCT user_id) FILTER (feature_category = 'Workflow Automation')
           AS automation_admins,
       count(DISTINCT user_id)
           FILTER (feature_category IN ('Pipeline Management', 'Workflow Automation'))
           AS engaged_admins,
       100 * engaged_admins / admin_count AS engagement_rate
FROM dim_user LEFT JOIN clean_product_events USING (user_id) WHERE is_admin = 1 GROUP BY 1
