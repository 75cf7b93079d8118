WITH breadth AS (
    SELECT *, (SELECT count(DISTINCT nullif(coalesce(event_name_canonical, 'unmapped'), 'login'))
               FROM clean_product_events e WHERE e.account_id = a.account_id) >= 3 AS broad
    FROM dim_account a
)
SELECT coalesce(segment, 'Unknown') AS segment, count(*) AS account_count,
       count(*) FILTER (broad) AS multi_feature_accounts,
       100 * avg(broad::INT) AS multi_feature_rate,
       100 * avg(is_churned) FILTER (broad) AS multi_feature_churn_rate,
       100 * avg(is_churned) FILTER (NOT broad) AS other_churn_rate
FROM breadth GROUP BY 1
