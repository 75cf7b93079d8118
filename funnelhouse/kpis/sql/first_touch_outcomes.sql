WITH earliest AS (
    SELECT * FROM clean_product_events
    QUALIFY event_timestamp = min(event_timestamp) OVER (PARTITION BY account_id)
), beginnings AS (
    SELECT account_id, hours_taken, is_churned,
           min(event_name_canonical) AS event_name_canonical, min(platform) AS platform
    FROM earliest JOIN trial_accounts USING (account_id) GROUP BY ALL
)
SELECT slice_by, coalesce(v, 'Unknown') AS slice_value, count(*) AS trial_accounts,
       100 * count(*) FILTER (hours_taken <= 168) / count(*) AS activation_rate,
       100 * avg(is_churned) AS churn_rate
FROM beginnings UNPIVOT INCLUDE NULLS (v FOR slice_by IN (event_name_canonical, platform))
GROUP BY 1, 2
