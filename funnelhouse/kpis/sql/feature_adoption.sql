WITH offered AS (
    SELECT *, unnest(['create_deal', 'log_activity', 'move_deal_stage', 'enable_automation',
                      'view_dashboard', 'invite_user']) AS feature
    FROM dim_account WHERE account_status = 'active'
), taken AS (
    SELECT *, EXISTS (SELECT 1 FROM clean_product_events e
                      WHERE e.account_id = o.account_id AND event_name_canonical = feature
                        AND event_date >= (SELECT as_of::DATE - 30 FROM reporting_instant)) AS used
    FROM offered o
)
SELECT slice_by, coalesce(v, 'Unknown') AS slice_value, feature, count(*) AS active_accounts,
       count(*) FILTER (used) AS using_accounts, 100 * avg(used::INT) AS adoption_rate
FROM taken UNPIVOT INCLUDE NULLS (v FOR slice_by IN (segment, country_code, acquisition_channel))
GROUP BY ALL
