WITH recent AS (
    SELECT account_id,
           count(DISTINCT event_name_canonical) FILTER (event_name_canonical <> 'login'
               AND event_date_sk >= strftime(as_of - INTERVAL 30 DAY, '%Y%m%d')::INT) AS features,
           max(CASE WHEN event_name_canonical <> 'login' THEN 0
                    WHEN event_timestamp >= as_of - INTERVAL 7 DAY THEN 25
                    WHEN event_timestamp >= as_of - INTERVAL 30 DAY THEN 12 END) AS login_points
    FROM fact_product_events JOIN reporting_instant ON true GROUP BY 1
), rescored AS (
    SELECT *, 5 * least(active_users_30d, 5) + 25 * least(coalesce(features, 0), 6) / 6
              + if(open_deals > 0, 25, 0) + coalesce(login_points, 0) AS score
    FROM fact_account_activation LEFT JOIN recent USING (account_id)
)
SELECT health_band AS usual_band,
       CASE WHEN is_churned = 1 THEN 'Churned' WHEN score >= 70 THEN 'Green'
            WHEN score >= 40 THEN 'Amber' ELSE 'Red' END AS recent_use_band,
       count(*) AS account_count, avg(engagement_score_raw) AS mean_usual_score,
       avg(score) AS mean_recent_use_score
FROM rescored GROUP BY ALL
