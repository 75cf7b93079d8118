WITH gathered AS (
    SELECT account_id, account_name, segment, acquisition_channel, country_code, region,
           account_status, is_churned, trial_start_date, trial_end_date, is_trial_date_missing,
           cohort_month, account_created_at,
           m.* EXCLUDE (account_id), s.* EXCLUDE (account_id, max_days_since_stage_change),
           (SELECT as_of FROM reporting_instant) AS now
    FROM dim_account
    JOIN account_milestones m USING (account_id)
    JOIN account_seats_and_deals s USING (account_id)
)
SELECT * EXCLUDE (now),
       (30 * least(active_users_30d, 5) + 25 * least(coalesce(distinct_features_used, 0), 6)
        + if(open_deals > 0, 150, 0)
        + if(last_any_event_at >= now - INTERVAL 7 DAY, 150,
             if(last_any_event_at >= now - INTERVAL 30 DAY, 72, 0))) / 6 AS engagement_score_raw,
       if(is_churned = 1, 'Churned',
          if(engagement_score_raw >= 70, 'Green', if(engagement_score_raw >= 40, 'Amber', 'Red')))
           AS health_band,
       CASE WHEN days_since_last_core_event IS NULL THEN 'No Activity'
            WHEN days_since_last_core_event <= 13 THEN 'Active (<14d)'
            WHEN days_since_last_core_event <= 30 THEN 'At Risk (14-30d)'
            ELSE 'Churning (30d+)' END AS activity_risk_band,
       CASE WHEN has_enabled_automation THEN '5 — Full Adoption'
            WHEN has_moved_stage THEN '4 — Pipeline Active'
            WHEN has_logged_activity THEN '3 — Activity Logged'
            WHEN has_created_deal THEN '2 — Deal Created'
            WHEN first_login_at IS NOT NULL THEN '1 — Logged In'
            ELSE '0 — No Activity' END AS activation_funnel_stage
FROM gathered
